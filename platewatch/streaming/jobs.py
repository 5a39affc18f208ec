"""Registry of streaming jobs, each reading a landing folder and writing to an output folder."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from platewatch.jobs.incremental import open_records
from platewatch.models.catalog import ModelCatalog
from platewatch.models.families import BOOSTED
from platewatch.operators.encoders import RiskRates
from platewatch.operators.features import FeatureFit
from platewatch.sources.keyed_table import KeyedTable
from platewatch.streaming import monitors, records, runner
from platewatch.streaming.restaurant_risk import RestaurantRiskStore
from platewatch.streaming.scoring import SCORE_KEYS, score_arrivals


@dataclass(frozen=True)
class StreamOptions:
    """Output and checkpoint locations, plus optional job-specific settings."""

    output: str
    checkpoint: str
    every: str | None = None
    as_of: date | None = None
    records: str | None = None
    fit: str | None = None
    models: str | None = None

    def required(self, name: str) -> str:
        if getattr(self, name) is None:
            raise ValueError(f"This streaming job needs the {name} folder")
        return getattr(self, name)


class Sink(NamedTuple):
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


class StreamJob(NamedTuple):
    """A streaming job. `source` is the key of its input schema in `schema.TABLE_SCHEMAS`."""

    source: str
    connect: Callable[[SparkSession, DataFrame, StreamOptions], Sink]

    def run(self, stream_df: DataFrame, options: StreamOptions) -> DataFrame:
        """Run the query until it terminates and return its output table."""
        sink = self.connect(stream_df.sparkSession, stream_df, options)
        runner.run_stream(
            stream_df.sparkSession, sink.writer, options.checkpoint, options.every
        )
        return sink.read()


def _build_ingest_sink(
    spark: SparkSession, payloads: DataFrame, options: StreamOptions
) -> Sink:
    return _build_append_sink(
        records.clean_and_deduplicate(payloads, options.as_of), options.output
    )


def _build_upsert_sink(
    spark: SparkSession, updates: DataFrame, options: StreamOptions
) -> Sink:
    table = open_records(spark, options.output)
    return Sink(records.upsert_updates(updates, table), table.read)


def _build_alerts_sink(
    spark: SparkSession, updates: DataFrame, options: StreamOptions
) -> Sink:
    return _build_append_sink(records.detect_high_risk_alerts(updates), options.output)


def _build_encode_sink(
    spark: SparkSession, updates: DataFrame, options: StreamOptions
) -> Sink:
    rates = RiskRates.load(spark, options.required("fit"))
    return _build_append_sink(records.encode_updates(updates, rates), options.output)


def _build_trend_sink(
    spark: SparkSession, inspections: DataFrame, options: StreamOptions
) -> Sink:
    table = KeyedTable(spark, options.output, monitors.TREND_KEYS)
    return Sink(
        runner.upsert_into(monitors.aggregate_borough_trend(inspections), table),
        table.read,
    )


def _build_monitor_sink(
    spark: SparkSession, predictions: DataFrame, options: StreamOptions
) -> Sink:
    table = KeyedTable(spark, options.output, monitors.MONITOR_KEYS)
    return Sink(
        runner.upsert_into(monitors.aggregate_model_metrics(predictions), table),
        table.read,
    )


def _build_risk_sink(
    spark: SparkSession, inspections: DataFrame, options: StreamOptions
) -> Sink:
    risk_store = RestaurantRiskStore(spark, options.output)
    return Sink(risk_store.follow(inspections), risk_store.read)


def _build_score_sink(
    spark: SparkSession, updates: DataFrame, options: StreamOptions
) -> Sink:
    records_table = open_records(spark, options.required("records"))
    fit = FeatureFit.load(spark, options.required("fit"))
    model = ModelCatalog(spark, options.required("models")).newest(BOOSTED.name)
    scores_table = KeyedTable(spark, options.output, SCORE_KEYS)
    return Sink(
        score_arrivals(updates, records_table, scores_table, fit, model),
        scores_table.read,
    )


def _build_append_sink(df: DataFrame, output_dir: str) -> Sink:
    reader = df.sparkSession.read.schema(df.schema)
    return Sink(runner.append_to(df, output_dir), lambda: reader.parquet(output_dir))


STREAM_JOBS = {
    "ingest": StreamJob("api_records", _build_ingest_sink),
    "upsert": StreamJob("inspection_updates", _build_upsert_sink),
    "alerts": StreamJob("inspection_updates", _build_alerts_sink),
    "encode": StreamJob("inspection_updates", _build_encode_sink),
    "score": StreamJob("inspection_updates", _build_score_sink),
    "trend": StreamJob("inspections", _build_trend_sink),
    "risk": StreamJob("inspections", _build_risk_sink),
    "monitor": StreamJob("scored_cases", _build_monitor_sink),
}
