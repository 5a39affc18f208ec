"""Read and write Parquet tables: named source tables and intermediate stage outputs."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.schema import TABLE_SCHEMAS
from platewatch.session import map_concurrently
from platewatch.sources.paths import MissingInputError, StoragePath, require_input
from platewatch.sources.replacement import StagedOverwrite, resolve_table_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stage(spark: SparkSession, path: str, description: str = "table") -> DataFrame:
    """Read a table with its stored schema, raising if it is missing or partially written."""
    path = resolve_table_path(spark, path)
    require_input(spark, path, description)
    table_dir = StoragePath(spark, path)
    if table_dir.children("_temporary") and not table_dir.is_finished():
        raise MissingInputError(f"The {description} at {path} was never finished")
    return spark.read.parquet(path)


def write_stage(df: DataFrame, path: str, by_year: bool = False) -> DataFrame:
    """Overwrite the table at `path` once the staged write completes, and return the stored table.

    If `by_year` is set, partition by `inspection_year` so that reads filtered by year
    benefit from partition pruning.
    """
    if by_year:
        df = df.withColumn("inspection_year", year("inspection_date"))
    with StagedOverwrite(df.sparkSession) as staging:
        staging.write(df, path, "inspection_year" if by_year else None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_stages(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> None:
    """Build tables concurrently and overwrite those under `folder` once all writes complete."""
    with StagedOverwrite(spark) as staging:
        map_concurrently(
            spark,
            lambda name: staging.write(builders[name](), f"{folder}/{name}"),
            builders,
        )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)
