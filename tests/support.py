"""Helpers for building small tables and comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from platewatch.models.datasets import feature_names
from platewatch.schema import LABEL, TABLE_SCHEMAS
from platewatch.session import Setting
from platewatch.sources.tables import create_small_table, table_path

_STDOUT_LOCK = Lock()
_DEFAULTS = {
    "inspections": {"camis": 1, "boro": "QUEENS", "inspection_date": date(2023, 1, 2)},
    "inspection_updates": {
        "camis": 1,
        "boro": "QUEENS",
        "inspection_date": date(2023, 1, 2),
    },
    "export_rows": {"boro": "Queens", "inspection_date": "03/05/2024"},
    "scored_cases": {"model_name": "a"},
}


def make_table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build the named table from partial rows. The first column defaults to a 1-based index."""
    schema = TABLE_SCHEMAS[name]
    columns = [field.split()[0].strip("`") for field in schema.split(", ")]
    rows_with_defaults = (
        {columns[0]: index, **_DEFAULTS.get(name, {}), **row}
        for index, row in enumerate(rows, 1)
    )
    return create_small_table(
        spark,
        [[row.get(column) for column in columns] for row in rows_with_defaults],
        schema,
    )


def make_records(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return make_table(spark, "inspections", rows)


def values(df: DataFrame, *columns: str, by: str | Sequence[str] = "row_id") -> list:
    """Collect one column as scalars, or several as tuples, ordered by `by`."""
    rows = [tuple(row) for row in df.orderBy(by).select(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[Setting | str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    overrides = {
        getattr(name, "key", name): str(value) for name, value in settings.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir` and any Arrow tables passed by name."""
    with duckdb.connect(config={"threads": 4, "temp_directory": ""}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows in any order, comparing floats with a tolerance."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    dtypes = {field.name: field.type for field in left.schema}
    assert dtypes == {field.name: field.type for field in right.schema}
    assert len(left) == len(right)
    float_columns = [
        name for name, dtype in dtypes.items() if pa.types.is_floating(dtype)
    ]
    exact_columns = [name for name in dtypes if name not in float_columns]

    def sort_rows(table: pa.Table) -> pa.Table:
        keys = {name: table[name] for name in exact_columns}
        keys |= {name: pc.round(table[name], 6) for name in float_columns}
        return table.take(
            pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
        )

    left, right = sort_rows(left), sort_rows(right)
    for name in exact_columns:
        pairs = zip(left[name].to_pylist(), right[name].to_pylist())
        differences = [pair for pair in pairs if pair[0] != pair[1]]
        assert (
            not differences
        ), f"{name} differs in {len(differences)} rows: {differences[:3]}"
    for name in float_columns:
        assert (
            left[name].is_null().equals(right[name].is_null())
        ), f"{name} differs in its nulls"
        np.testing.assert_allclose(
            left[name], right[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def pairwise_auc(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of concordant (failed, passed) pairs; ties count as half."""
    labels, probabilities = np.asarray(labels), np.asarray(probabilities)
    negatives = probabilities[labels == 0]
    concordance = [
        (negatives < p).mean() + (negatives == p).mean() / 2
        for p in probabilities[labels == 1]
    ]
    return float(np.mean(concordance))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_features_and_labels(
    df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect a model matrix's row IDs, features and labels as arrays ordered by `row_id`."""
    table = df.toArrow().sort_by("row_id")
    features = np.column_stack([table[name] for name in feature_names(df)])
    return table["row_id"].to_numpy(), features, table[LABEL].to_numpy()


def standardize_with_intercept(features: np.ndarray) -> np.ndarray:
    """Z-score the features and append an intercept column of ones."""
    scale = np.where(np.ptp(features, axis=0) == 0, 1, features.std(axis=0))
    return np.column_stack(
        [(features - features.mean(axis=0)) / scale, np.ones(len(features))]
    )
