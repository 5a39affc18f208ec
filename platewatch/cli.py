"""Restaurant inspection analytics on Spark. Every path may be local or on the cluster's storage."""

import json
import logging
import sys
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from posixpath import normpath

from pyspark.sql import DataFrame, SparkSession

from platewatch import presets
from platewatch.jobs import incremental, ingest, modelling, publish
from platewatch.jobs.incremental import read_records
from platewatch.jobs.modelling import TrainingOptions
from platewatch.jobs.refresh import refresh_risk
from platewatch.jobs.stages import STAGES, StagedPipeline
from platewatch.models.catalog import NoSuchModelError
from platewatch.models.datasets import IS_TRAINING, add_split
from platewatch.models.families import BOOSTED, FAMILIES, QUICK_GRIDS
from platewatch.operators import lookups
from platewatch.operators.features import FeatureFit
from platewatch.operators.slices import ALL, filter_slice
from platewatch.plans.directory import QUERIES, QUICK_QUERIES
from platewatch.schema import ABSENT_FIELDS, TABLE_SCHEMAS
from platewatch.session import build_session
from platewatch.sources.csv_files import read_export
from platewatch.sources.json_records import read_json_lines
from platewatch.sources.paths import MissingInputError
from platewatch.sources.tables import read_stage, write_stage
from platewatch.streaming.jobs import STREAM_JOBS, StreamOptions
from platewatch.streaming.runner import MAX_FILES_PER_BATCH, read_parquet_stream

Command = Callable[[SparkSession, Namespace], None]


def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV exports and replace the cleaned table."""
    job = ingest.ingest_mixed_csv if args.mixed else ingest.ingest_csv
    job(spark, args.exports, args.output, args.as_of)


def ingest_json(spark: SparkSession, args: Namespace) -> None:
    """Clean JSON records and replace the cleaned table."""
    read = read_stage if args.parquet else read_json_lines
    ingest.ingest_json(read(spark, args.payloads), args.output, args.as_of)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write a report on CSV exports as they are, before cleaning."""
    publish.publish_exploration(
        read_export(spark, args.exports).drop(ABSENT_FIELDS), args.output
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Replace the feature table with that of the cleaned records."""
    fit = FeatureFit.load(spark, args.fit) if args.fit else None
    modelling.write_feature_table(read_records(spark, args.records), args.output, fit)


def fit_features(spark: SparkSession, args: Namespace) -> None:
    """Learn and save the rates and gap fillers that encode later rows."""
    records = read_records(spark, args.records)
    if args.test_year:
        records = add_split(records, args.test_year).filter(IS_TRAINING)
    FeatureFit.learn(records).save(args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, fit, compare and save the three classifiers."""
    options = _options_from_args(TrainingOptions, args)
    modelling.train_models(spark, args.feature_table, args.models, options).show()


def run_stages(spark: SparkSession, args: Namespace) -> None:
    """Go from a raw export to trained models, continuing after the last finished stage."""
    options = _options_from_args(TrainingOptions, args)
    run = StagedPipeline(spark, args.export, args.folder, args.as_of, options, args.csv)
    if args.stage:
        run.run(args.stage)
    else:
        run.run_all().show()


def score(spark: SparkSession, args: Namespace) -> None:
    """Replace the scored table, using the newest boosted model or the one given."""
    featured = read_stage(spark, args.feature_table, "feature table")
    modelling.write_scores(featured, args.models, args.output, args.model_id)


def explain(spark: SparkSession, args: Namespace) -> None:
    """Write each feature's contribution to every row's output under the newest model of a kind."""
    featured = read_stage(spark, args.feature_table, "feature table")
    modelling.write_attributions(featured, args.models, args.output, args.model)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Replace the tables behind the dashboard."""
    publish.publish_dashboard(read_records(spark, args.records), args.output).show(
        truncate=False
    )


def insights(spark: SparkSession, args: Namespace) -> None:
    """Train the three classifiers afresh, and replace the tables behind the model page."""
    featured = read_stage(spark, args.feature_table, "feature table")
    modelling.publish_insights(
        featured, args.output, _options_from_args(TrainingOptions, args)
    ).show()


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a repeatable, stratified sample of the cleaned records as CSV."""
    publish.publish_sample(
        read_records(spark, args.records), args.output, args.size, args.seed
    )


def search(spark: SparkSession, args: Namespace) -> None:
    """Find the restaurants with a name that contains a term."""
    _write_or_show(
        lookups.find_by_name(read_records(spark, args.records), args.term, args.regex),
        args,
    )


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Show the latest record of one restaurant."""
    _write_or_show(
        lookups.latest_record(read_records(spark, args.records), args.camis), args
    )


def show_slice(spark: SparkSession, args: Namespace) -> None:
    """Show or write the records of one borough, cuisine and year."""
    records = read_records(spark, args.records)
    _write_or_show(filter_slice(records, args.boro, args.cuisine, args.year), args)


def timelines(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned records as CSV files in restaurant and date order."""
    publish.export_timelines(
        read_records(spark, args.records), args.output, args.compress
    )


def store(spark: SparkSession, args: Namespace) -> None:
    """Store cleaned records as a table that takes updates."""
    records = read_records(spark, args.records)
    incremental.store_records(records, args.table)
    if args.history:
        incremental.store_history(records, args.history)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new and corrected rows into a stored table."""
    updates = read_stage(spark, args.updates, "updates")
    incremental.merge_updates(incremental.open_records(spark, args.table), updates)
    if args.history:
        incremental.refresh_history(
            incremental.open_records(spark, args.history), updates
        )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge updates into a stored table, rescore it, republish it, and list whose risk moved."""
    table = incremental.open_records(spark, args.table)
    updates = read_stage(spark, args.updates, "updates")
    refresh_risk(table, updates, args.models, args.output).groupBy(
        "movement"
    ).count().show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    job = STREAM_JOBS[args.job]
    arriving = read_parquet_stream(
        spark, args.landing, TABLE_SCHEMAS[job.source], args.files_per_batch
    )
    job.run(arriving, _options_from_args(StreamOptions, args))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and show or write its result."""
    chosen = QUICK_QUERIES if args.quick else QUERIES
    _write_or_show(chosen[args.name](spark, args.data_dir), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="platewatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *paths: str, shared: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        added.set_defaults(command=command, paths=paths)
        for path in paths:
            added.add_argument(path)
        return added

    as_of = _as_of_option()
    training = _training_options()
    history = _history_option()
    output = _output_option()
    add(ingest_csv, "exports", "output", shared=[as_of]).add_argument(
        "--mixed",
        action="store_true",
        help="keep files with different fields apart, and flag them",
    )
    add(ingest_json, "payloads", "output", shared=[as_of]).add_argument(
        "--parquet",
        action="store_true",
        help="read a table with a payload column, not JSON lines",
    )
    add(explore, "exports", "output")
    add(features, "records", "output").add_argument(
        "--fit", help="output of fit-features"
    )
    add(fit_features, "records", "output").add_argument(
        "--test-year", type=int, help="learn only from the years before this one"
    )
    add(train, "feature_table", "models", shared=[training])
    staged = add(run_stages, "export", "folder", shared=[as_of, training])
    staged.add_argument("--stage", choices=STAGES, help="run only this stage")
    staged.add_argument(
        "--csv", action="store_true", help="the export is CSV, not Parquet"
    )
    add(score, "feature_table", "models", "output").add_argument("--model-id", type=int)
    add(explain, "feature_table", "models", "output").add_argument(
        "--model", choices=FAMILIES, default=BOOSTED.name
    )
    add(dashboard, "records", "output")
    add(insights, "feature_table", "output", shared=[training])
    drawn = add(sample, "records", "output")
    drawn.add_argument("--size", type=int, default=5000)
    drawn.add_argument("--seed", type=int, default=presets.SEED)
    searching = add(search, "records", shared=[output])
    searching.add_argument("term")
    searching.add_argument(
        "--regex", action="store_true", help="the term is a regular expression"
    )
    add(lookup, "records", shared=[output]).add_argument("camis", type=int)
    sliced = add(show_slice, "records", shared=[output])
    for choice in ("--boro", "--cuisine", "--year"):
        sliced.add_argument(choice, default=ALL)
    add(timelines, "records", "output").add_argument(
        "--compress",
        action=BooleanOptionalAction,
        help="gzip; by default past a million rows",
    )
    add(store, "records", "table", shared=[history])
    add(merge, "updates", "table", shared=[history])
    add(refresh, "table", "updates", "models", "output")
    add(stream, "landing", "output", "checkpoint", shared=[as_of, _stream_options()])
    named = add(query, "data_dir", shared=[output])
    named.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="see below"
    )
    named.formatter_class = RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name}\n    {each.__doc__}" for name, each in QUERIES.items()
    )
    named.add_argument(
        "--quick", action="store_true", help="tune trees over two small candidates"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if len({normpath(getattr(args, path)) for path in args.paths}) < len(args.paths):
        parser.error(f"{' and '.join(args.paths)} must be different paths")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (FileExistsError, MissingInputError, NoSuchModelError, ValueError) as error:
        print(f"platewatch: {error}", file=sys.stderr)
        return 1
    return 0


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        write_stage(result, args.output)
    else:
        result.show(truncate=False)


def _output_option() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument("--output", help="write the result here as Parquet")
    return shared


def _as_of_option() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="drop inspections after this day; default today",
    )
    return shared


def _history_option() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--history", help="also keep the history features in this folder"
    )
    return shared


def _training_options() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument("--version", default="v1")
    shared.add_argument("--test-year", type=int, default=presets.FIRST_TEST_YEAR)
    shared.add_argument("--seed", type=int, default=presets.SEED)
    shared.add_argument(
        "--grids",
        type=_grids,
        default="full",
        help='full, quick, or JSON such as {"random_forest": {"depth": [5, 10]}}',
    )
    shared.add_argument(
        "--no-balance",
        dest="balance",
        action="store_false",
        help="add no synthetic rows",
    )
    shared.add_argument(
        "--without-findings",
        action="store_true",
        help="leave out the inspection's own findings",
    )
    return shared


def _stream_options() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument("job", choices=STREAM_JOBS)
    shared.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    shared.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)
    shared.add_argument("--fit", help="output of fit-features; for encode and score")
    shared.add_argument("--records", help="table made by store; for score")
    shared.add_argument("--models", help="model folder; for score")
    return shared


def _grids(text: str) -> dict:
    named = {"full": {}, "quick": QUICK_GRIDS}
    return named[text] if text in named else json.loads(text)


def _options_from_args[Options](kind: type[Options], args: Namespace) -> Options:
    """A dataclass of options, filled from the arguments of the same names."""
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})
