"""Path utilities for cluster storage, built on the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc,inspection_year=*}"


class MissingInputError(FileNotFoundError):
    """An input that a job needs is absent or was never finished."""


class StoragePath:
    """A local, HDFS or object-store path with basic file system operations."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def hidden_sibling(self, suffix: str) -> StoragePath:
        """Return the sibling path `.NAME.suffix`, which Spark readers ignore."""
        qualified = self._files.makeQualified(self._path)
        return StoragePath(
            self._spark,
            f"{qualified.getParent().toString()}/.{qualified.getName()}.{suffix}",
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_finished(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match the glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matching(pattern))

    def finished_children(self, pattern: str = "*") -> dict[str, int]:
        """Map each matching completed subdirectory to its `_SUCCESS` timestamp in epoch ms."""
        return {
            marker.getPath().getParent().getName(): marker.getModificationTime()
            for marker in self._matching(f"{pattern}/_SUCCESS")
        }

    def holds_only(self, pattern: str) -> bool:
        """Return whether this is a directory whose entries all match the glob pattern."""
        return len(self._files.listStatus(self._path)) == len(self._matching(pattern))

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def set_modified(self, epoch_ms: int) -> None:
        self._files.setTimes(self._path, epoch_ms, -1)

    def move_to(self, target: StoragePath) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created in this run."""
        self._files.delete(self._path, True)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(
                f"{self} exists, so it cannot serve as a temporary folder"
            )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._path) or []


def require_input(spark: SparkSession, location: str, description: str) -> None:
    """Raise a `MissingInputError` naming the input if `location` does not exist."""
    if not StoragePath(spark, location).exists():
        raise MissingInputError(f"No {description} found at {location}")


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise if `location` holds anything but Spark output, so a typo cannot replace other data."""
    path = StoragePath(spark, location)
    if path.exists() and not path.holds_only(_SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"Will not replace {location}: it is not a table written by Spark"
        )


def compute_files_digest(spark: SparkSession, location: str) -> int | None:
    """Hash the path, size and modification time of all files at or under `location`."""
    if not StoragePath(spark, location).exists():
        return None
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
