"""Helpers for accessing the cluster's shared storage from Python tasks."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from platewatch.sources.paths import StoragePath


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or absolute path to an Arrow filesystem and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create an output folder and return its URI. Fail if it exists, to avoid overwriting data."""
    path = StoragePath(spark, location)
    if path.exists():
        raise FileExistsError(f"Will not write to {location}: it already exists")
    filesystem, folder = resolve_filesystem(path.uri())
    filesystem.create_dir(folder)
    return path.uri()
