"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Unlike a cached DataFrame, data stored here survives executor loss.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.paths import StoragePath

# Scratch directories created during the current `materialize_and_clean_up` call.
_tracked_scratch_paths: ContextVar[list[StoragePath]] = ContextVar("made_meanwhile")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/platewatch-{uuid4().hex}"
        StoragePath(spark, checkpoint_dir).create_temporary()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a unique scratch path, shared by all executors and deleted on application exit."""
    scratch_dir = StoragePath(
        spark, f"{_get_checkpoint_dir(spark)}/platewatch-{uuid4().hex}"
    )
    scratch_dir.create_temporary()
    _tracked_scratch_paths.get([]).append(scratch_dir)
    return f"{scratch_dir}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, for later passes that read all columns."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet, for later passes that benefit from column pruning."""
    spark = rows.sparkSession
    path = create_scratch_path(spark, name)
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def materialize_and_clean_up(build_fn: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate tables it created."""
    scratch_dirs = []
    token = _tracked_scratch_paths.set(scratch_dirs)
    try:
        df = build_fn()
    finally:
        _tracked_scratch_paths.reset(token)
    materialized_df = materialize(df, name)
    for scratch_dir in scratch_dirs:
        scratch_dir.remove()
    return materialized_df
