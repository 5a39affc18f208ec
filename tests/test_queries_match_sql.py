"""Test that each query with a DuckDB reference statement returns the same rows as that statement."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewatch.plans import (
    dashboard_sql,
    datasets_sql,
    evaluation_sql,
    features_sql,
    ingestion_sql,
    scoring_sql,
    updates_sql,
)
from platewatch.plans.directory import QUERIES
from platewatch.schema import TABLE_SCHEMAS
from platewatch.sources.tables import table_path
from tests.support import assert_same_rows, configured, get_physical_plan, run_sql

STATEMENTS = {
    name: getattr(sql_module, name.upper())
    for sql_module in (
        ingestion_sql,
        features_sql,
        datasets_sql,
        evaluation_sql,
        scoring_sql,
        dashboard_sql,
        updates_sql,
    )
    for name in QUERIES
    if hasattr(sql_module, name.upper())
}


def compare_with_sql(
    folder: str, spark, name: str, settings: dict | None = None
) -> str:
    """Assert that a query's result matches its reference SQL, and return its physical plan."""
    with configured(spark, settings or {}):
        result_df = QUERIES[name](spark, folder)
        assert_same_rows(result_df, run_sql(folder, STATEMENTS[name]))
    return get_physical_plan(result_df)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(with_siblings, data_dir, name):
    plan = with_siblings(partial(compare_with_sql, data_dir))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_export_rows",
        "ingest_api_records",
        "prepare_model_data",
        "risk_cards",
        "search_by_name",
        "slice_score_histogram",
        "violation_recurrence",
        "model_comparison",
    ],
)
def test_query_matches_sql_on_edge_cases(with_siblings, odd_dir, name):
    with_siblings(partial(compare_with_sql, odd_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_empty_tables(with_siblings, empty_dir, name):
    with_siblings(partial(compare_with_sql, empty_dir))


@pytest.mark.parametrize(
    "name",
    [
        "ingest_export_files",
        "draw_development_sample",
        "risk_map_sample",
        "approx_restaurant_counts",
        "approx_score_quantiles",
        "approx_roc_auc",
        "minority_neighbours",
        "tree_attributions",
    ],
)
def test_query_without_sql_returns_no_rows_for_empty_tables(
    with_siblings, empty_dir, name
):
    assert (
        with_siblings(lambda spark, name: QUERIES[name](spark, empty_dir).collect())
        == []
    )


@pytest.fixture(scope="module")
def skewed_dir(tiny_dir, tmp_path_factory) -> str:
    """Synthetic skewed data: one restaurant has a third of the rows, half of them on one day.

    Nulls and inconsistently formatted strings are also injected at random.
    """
    rng = random.Random(7)

    def add_skew_and_noise(row: dict) -> dict:
        if rng.random() < 1 / 3:
            row |= {"camis": 10480017, "zipcode": "10008"}
            if rng.random() < 1 / 2:
                row["inspection_date"] = date(2023, 12, 31)
        for column in (
            "camis",
            "dba",
            "zipcode",
            "nta",
            "score",
            "grade",
            "critical_flag",
        ):
            if rng.random() < 0.1:
                row[column] = None
        for column in (
            "boro",
            "cuisine_description",
            "critical_flag",
            "inspection_type",
        ):
            if row[column] and rng.random() < 0.1:
                row[column] = rng.choice([row[column].lower(), f" {row[column]}", ""])
        return row

    def skew_inspections(name: str, table: pa.Table) -> pa.Table:
        if name != "inspections":
            return table
        rows = [add_skew_and_noise(row) for row in table.to_pylist()]
        rng.shuffle(rows)
        return pa.Table.from_pylist(rows, table.schema)

    return _write_modified_copy(
        tiny_dir, tmp_path_factory.mktemp("skewed"), skew_inspections
    )


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Dataset in which every table is empty except for the saved models."""
    return _write_modified_copy(
        tiny_dir,
        tmp_path_factory.mktemp("empty"),
        lambda name, table: table if "model" in name else table.slice(0, 0),
    )


def _write_modified_copy(source_dir: str, target_dir: Path, transform) -> str:
    for name in TABLE_SCHEMAS:
        table = transform(name, pq.read_table(table_path(source_dir, name)))
        pq.write_table(table, table_path(str(target_dir), name))
    return str(target_dir)
