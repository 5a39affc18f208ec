"""Publish user-facing tables: the dashboard, reports, samples and timelines."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewatch import presets
from platewatch.functions.sql import literals
from platewatch.operators import exploration, lookups, maps, quality, reports, slices
from platewatch.operators.histograms import histogram
from platewatch.operators.history import (
    TABLE_ORDER,
    TIMELINE_COLUMNS,
    add_historical_risk,
    add_table_sort_key,
)
from platewatch.operators.labels import add_label
from platewatch.operators.ordered import RowIndex, scan
from platewatch.operators.sampling import stratified_sample
from platewatch.operators.tallies import preaggregate_records
from platewatch.schema import LABEL
from platewatch.session import map_concurrently
from platewatch.sources.csv_files import ROWS_PER_FILE, read_csv, write_csv
from platewatch.sources.replacement import StagedOverwrite
from platewatch.sources.scratch import materialize
from platewatch.sources.tables import read_stage, write_stages

log = logging.getLogger(__name__)

# Approximate row limit of a spreadsheet.
PLAIN_EXPORT_ROWS = 1_000_000

_RATED_FIELDS = ("dba", "boro", "cuisine_description", "score", "latitude", "longitude")


class DashboardTable(NamedTuple):
    """A table defined as `build(basis(records))`. Tables with the same `basis` share its result."""

    name: str
    page: str
    basis: Callable[[DataFrame], DataFrame]
    build: Callable[[DataFrame], DataFrame]


def rated_records(records: DataFrame) -> DataFrame:
    """Materialize the card and map marker columns along with each restaurant's historical risk."""
    display_cols = (name for name in _RATED_FIELDS if name in records.columns)
    return add_historical_risk(
        add_label(records).select(*TIMELINE_COLUMNS, LABEL, *display_cols)
    )


def stored_tallies(records: DataFrame) -> DataFrame:
    return materialize(preaggregate_records(add_label(records)), "tallies")


def history_cards(risk_df: DataFrame) -> DataFrame:
    """Build the lookup page's risk cards from each restaurant's failure history."""
    return lookups.risk_cards(risk_df).drop("icon")


DASHBOARD_TABLES = (
    DashboardTable("overview_kpis", "home", add_label, reports.overview),
    DashboardTable("monthly_trend", "home", stored_tallies, reports.monthly_trend),
    DashboardTable(
        "borough_risk_ranking", "home", stored_tallies, reports.borough_ranking
    ),
    DashboardTable("risk_cards", "lookup", rated_records, history_cards),
    DashboardTable("risk_map_sample", "map", rated_records, maps.map_sample),
    DashboardTable(
        "filter_choices", "analytics", stored_tallies, slices.filter_choices
    ),
    DashboardTable("slice_totals", "analytics", stored_tallies, slices.slice_totals),
    DashboardTable(
        "slice_grade_distribution", "analytics", stored_tallies, slices.slice_grades
    ),
    DashboardTable(
        "slice_score_histogram", "analytics", stored_tallies, slices.slice_histograms
    ),
    DashboardTable(
        "slice_riskiest_cuisines",
        "analytics",
        stored_tallies,
        slices.slice_riskiest_cuisines,
    ),
)


def publish_dashboard(records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite all dashboard tables in `output_dir` together and return a summary row for each.

    A DataFrame's file listing is fixed at read time, so all tables reflect the same input snapshot.
    """
    with StagedOverwrite(records.sparkSession) as overwrite:
        row_counts = stage_dashboard_tables(records, output_dir, overwrite)
    stack_rows = [
        f"{literals([table.name, table.page])}, {count}L" for table, count in row_counts
    ]
    return read_stage(records.sparkSession, f"{output_dir}/overview_kpis").selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (table_name, page, row_count)",
        "total_rows AS source_rows",
        "latest_date",
    )


def stage_dashboard_tables(
    records: DataFrame, output_dir: str, overwrite: StagedOverwrite
) -> list[tuple[DashboardTable, int]]:
    """Write the dashboard tables within a staged overwrite and return each with its row count."""
    spark = records.sparkSession

    def stage_group(
        basis: Callable[[DataFrame], DataFrame],
    ) -> list[tuple[DashboardTable, int]]:
        base_df = basis(records)

        def stage_table(table: DashboardTable) -> tuple[DashboardTable, int]:
            return (
                table,
                overwrite.write(
                    table.build(base_df), f"{output_dir}/{table.name}"
                ).count(),
            )

        return map_concurrently(
            spark, stage_table, [t for t in DASHBOARD_TABLES if t.basis is basis]
        )

    bases = dict.fromkeys(table.basis for table in DASHBOARD_TABLES)
    return [
        result
        for results in map_concurrently(spark, stage_group, bases)
        for result in results
    ]


def publish_exploration(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write profiling tables for a raw export to `output_dir` and return the breakdown table."""
    spark = raw_df.sparkSession
    parsed_df = exploration.parse_and_label(raw_df)
    tables = {
        "breakdown": lambda: exploration.breakdown(parsed_df),
        "headline": lambda: exploration.summarize_export(parsed_df),
        "missing_profile": lambda: quality.missing_profile(raw_df),
        "score_histogram": lambda: histogram(parsed_df, "score", bins=50),
    }
    write_stages(spark, tables, output_dir)
    summary = read_stage(spark, f"{output_dir}/headline").first()
    log.info("Export: %s", ", ".join(f"{k}={v}" for k, v in summary.asDict().items()))
    return read_stage(spark, f"{output_dir}/breakdown")


def publish_sample(
    records: DataFrame, output_dir: str, size: int = 5000, seed: int = presets.SEED
) -> DataFrame:
    """Overwrite the development sample's CSV files, log summary stats, and return the sample."""
    sample = materialize(stratified_sample(records, size, seed), "sample")
    write_csv(sample, output_dir)
    summary_cols = ("total_rows", "unique_restaurants", "first_date", "last_date")
    summary = quality.summarize(sample).select(*summary_cols).first()
    log.info("Sample: %d rows of %d restaurants, from %s to %s", *summary)
    return sample


def export_timelines(
    records: DataFrame, output_dir: str, compress: bool | None = None
) -> DataFrame:
    """Write the records as CSV sorted by restaurant and date, then read back and return the output.

    `timeline_position` is the global row index in that order, with unknown restaurants last.
    Uncompressed CSV is about twelve times the size of the table, so exports larger than
    `PLAIN_EXPORT_ROWS` rows are written as `.csv.gz`. Set `compress` to override this.
    """
    if compress is None:
        compress = records.count() > PLAIN_EXPORT_ROWS
    position = {"timeline_position": RowIndex()}
    timelines = (
        scan(
            add_table_sort_key(records),
            [],
            TABLE_ORDER,
            position,
            task_rows=ROWS_PER_FILE,
        )
        .select("row_id", "timeline_position", *records.drop("row_id").columns)
        .sortWithinPartitions("timeline_position")
    )
    write_csv(timelines, output_dir, compress)
    return read_csv(records.sparkSession, output_dir, timelines.schema)
