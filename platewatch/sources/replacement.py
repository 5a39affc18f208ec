"""Staged table overwrites that keep the last committed version readable if a job fails.

A new table is staged in the sibling directory `.NAME.versions` and then renamed into place.
The previous version is archived there as `replaced-TIME`. Archived versions are never deleted:
retention is up to the table's owner.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from types import TracebackType
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.paths import StoragePath, require_replaceable

# Directory that holds the previous version between the two renames of a swap.
_OUTGOING = "outgoing"


class StagedOverwrite:
    """Context manager that commits staged table writes on success and discards them on error."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._drafts: list[tuple[StoragePath, StoragePath]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        for staging_dir, table_dir in self._drafts:
            if error is None:
                _swap_table(staging_dir, table_dir)
            else:
                staging_dir.remove()

    def write(
        self, df: DataFrame, path: str, partition_by: str | None = None
    ) -> DataFrame:
        """Stage `df` as Parquet for `path`. The result is readable until the context exits."""
        staging_dir = self.write_with(
            lambda dest: df.write.parquet(dest, partitionBy=partition_by), path
        )
        return self._spark.read.schema(df.schema).parquet(staging_dir)

    def write_with(self, write_fn: Callable[[str], None], path: str) -> str:
        """Stage the table for `path` using `write_fn` and return the new staging directory."""
        require_replaceable(self._spark, path)
        table_dir = StoragePath(self._spark, path)
        staging_dir = _get_versions_dir(table_dir) / f"draft-{uuid4().hex}"
        self._drafts.append((staging_dir, table_dir))
        write_fn(str(staging_dir))
        return str(staging_dir)


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or the previous version's location if a swap was interrupted."""
    table_dir = StoragePath(spark, path)
    if (
        not table_dir.exists()
        and (outgoing_dir := _get_versions_dir(table_dir) / _OUTGOING).exists()
    ):
        return str(outgoing_dir)
    return path


def _get_versions_dir(table_dir: StoragePath) -> StoragePath:
    return table_dir.hidden_sibling("versions")


def _swap_table(staging_dir: StoragePath, table_dir: StoragePath) -> None:
    versions_dir = _get_versions_dir(table_dir)
    outgoing_dir = versions_dir / _OUTGOING

    def archive_outgoing() -> None:
        if outgoing_dir.exists():
            outgoing_dir.move_to(
                versions_dir / f"replaced-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )

    if table_dir.exists():
        archive_outgoing()
        table_dir.move_to(outgoing_dir)
    staging_dir.move_to(table_dir)
    archive_outgoing()
