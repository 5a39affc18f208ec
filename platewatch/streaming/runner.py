"""Streaming sources, sinks and query execution."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from platewatch.sources.keyed_table import KeyedTable
from platewatch.sources.paths import StoragePath, require_input
from platewatch.sources.scratch import create_scratch_path

log = logging.getLogger(__name__)

# Prevents a large backlog from being processed as a single all-or-nothing batch.
MAX_FILES_PER_BATCH = 1000
_LOG_INTERVAL_SECONDS = 30

# State retains every key and would outgrow the heap, so use the RocksDB state store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in `landing_dir` as a stream, oldest first."""
    require_input(spark, landing_dir, "landing folder")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a multi-batch stream to backfill a streaming job.

    The table is read in place unless it has too few files, in which case it is copied first.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = create_scratch_path(spark, "replay")
        rows_per_file = -(-df.count() // num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(1, len(df.inputFiles()) // num_batches)
    return read_parquet_stream(
        spark, path, schema, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def replay_in_order(
    spark: SparkSession, path: str, schema: str, order_col: str, num_batches: int = 3
) -> DataFrame:
    """Like `replay`, but order batches by `order_col` regardless of the table's file layout."""
    df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(1, len(df.inputFiles()) // num_batches)
    folder = StoragePath(spark, create_scratch_path(spark, "replay"))
    df.repartitionByRange(num_batches * files_per_batch, order_col).write.parquet(
        str(folder)
    )
    # The file source reads by modification time, and Spark names part files in range order.
    for mtime_seconds, name in enumerate(folder.children("part-*"), 1):
        (folder / name).set_modified(1000 * mtime_seconds)
    return read_parquet_stream(
        spark, str(folder), schema, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def pre_deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate within each Arrow batch, as a map-side step before `dropDuplicates`.

    Streaming `dropDuplicates` does not pre-aggregate, so every duplicate of a frequently
    redelivered row would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def append_to(df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table. Spark's file sink commits each batch exactly once."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def upsert_into(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the groups updated by each batch. Batch retries are idempotent."""
    return aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def for_each_tagged_batch(
    df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `handler` with each batch and a tag that is unique to it and stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}.{batch_id}")

    return df.writeStream.foreachBatch(process_batch)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
) -> None:
    """Process all available data and stop, or keep triggering at `interval` (e.g. "5 minutes").

    Log the input row count and observed metrics of each non-empty batch.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(_ROCKSDB_STATE_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        # AQE does not coalesce partitions in stateful queries, and each one opens a state store.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _with_default_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    last_logged_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_id and progress.numInputRows:
                    _log_batch(progress)
                    last_logged_id = progress.batchId
    finally:
        query.stop()


def _log_batch(progress: StreamingQueryProgress) -> None:
    metrics = (
        pair
        for row in progress.observedMetrics.values()
        for pair in row.asDict().items()
    )
    metrics_text = "".join(f", {name}={value}" for name, value in metrics)
    log.info(
        "Batch %d: %d rows%s", progress.batchId, progress.numInputRows, metrics_text
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
