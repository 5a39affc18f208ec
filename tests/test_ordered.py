"""Test segmented windows against a reference implementation that loops over each full group."""

import json
import random
from itertools import pairwise, takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from platewatch.operators import as_of, ordered
from platewatch.operators.as_of import scan_as_of
from platewatch.operators.joins import lookup_join, salted_join
from platewatch.operators.ordered import (
    PrecedingAggregate,
    RowIndex,
    Lag,
    Streak,
    GroupTotal,
    scan,
)
from platewatch.session import BROADCAST_ROWS, SEGMENT_ROWS
from platewatch.sources.tables import create_small_table
from tests.support import assert_same_rows, configured, get_physical_plan, values

SCHEMA = "row_id bigint, site string, day int, value bigint"
MEASURES = {
    "place": RowIndex(),
    "sum_before": PrecedingAggregate("sum", "value"),
    "least_before": PrecedingAggregate("min", "value"),
    "most_before": PrecedingAggregate("max", "value"),
    "one_back": Lag("value"),
    "two_back": Lag("value", back=2),
    "run": Streak("value > 0"),
    "group_rows": GroupTotal("1"),
    "day_total": GroupTotal("coalesce(value, 0)", ["day"]),
    "number_in_day": GroupTotal("1", ["day"], so_far=True),
}
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def reference_scan(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return row[2] is not None, row[2], row[0]

    expected = []
    for row in sorted(rows):
        group = sorted((other for other in rows if other[1] == row[1]), key=sort_key)
        preceding = [other[3] for other in group[: group.index(row)]]
        non_null = [value for value in preceding if value is not None]
        same_day_rows = [other for other in group if other[2] == row[2]]
        expected.append(
            (
                len(preceding),
                sum(non_null) if non_null else None,
                min(non_null, default=None),
                max(non_null, default=None),
                [None, *preceding][-1],
                [None, None, *preceding][-2],
                len(
                    list(takewhile(lambda value: (value or 0) > 0, reversed(preceding)))
                ),
                len(group),
                sum(other[3] or 0 for other in same_day_rows),
                same_day_rows.index(row) + 1,
            )
        )
    return expected


def run_scan(spark, rows: list[tuple], segment_rows: int) -> list[tuple]:
    with configured(spark, {SEGMENT_ROWS: segment_rows}):
        df = create_small_table(spark, rows, SCHEMA).repartition(3)
        return values(scan(df, ["site"], ["day", "row_id"], MEASURES), *MEASURES)


@pytest.mark.parametrize("segment_rows", [2, 7, 50, 10_000])
def test_measures_are_independent_of_segment_size(spark, segment_rows):
    rng = random.Random(segment_rows)
    sites = ["hall"] * 6 + ['o\'d "name"\\', "cafe", None]
    rows = [
        (
            row_id,
            rng.choice(sites),
            rng.choice([None, 1, 2, 2, 2, 2, 3, rng.randrange(99)]),
            rng.choice([None, -3, 0, *range(1, 30)]),
        )
        for row_id in rng.sample(range(-500, 500), 400)
    ]
    assert run_scan(spark, rows, segment_rows) == reference_scan(rows)


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.integers(0, 2), st.none() | st.integers(-1, 2)
        ),
        min_size=32,
        max_size=60,
    ),
    st.integers(2, 4),
)
def test_streaks_and_days_can_span_multiple_segments(spark, row_values, segment_rows):
    rows = [(row_id, *row) for row_id, row in enumerate(row_values)]
    assert run_scan(spark, rows, segment_rows) == reference_scan(rows)


def max_partition_fraction(df) -> float:
    sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(size[1] for size in sizes) / sum(size[1] for size in sizes)


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(60_000).selectExpr(
        "id AS row_id", "if(id % 4 > 0, -1, id) AS site"
    )
    with configured(spark, {SEGMENT_ROWS: 500, **NO_BROADCAST}):
        assert (
            max_partition_fraction(
                scan(df, ["site"], ["row_id"], {"place": RowIndex()})
            )
            < 0.25
        )


@pytest.mark.parametrize("rows", range(20_000, 20_400, 100))
def test_no_boundary_is_dropped_when_segment_size_increases(spark, monkeypatch, rows):
    monkeypatch.setattr(ordered, "MAX_CUTS", 100)
    segment_rows = rows // 125
    boundaries = ordered._find_segment_boundaries(
        spark.range(rows), [], ["id"], segment_rows
    )
    offsets = [0, *(json.loads(boundary.place)["id"] for boundary in boundaries), rows]
    assert max(end - start for start, end in pairwise(offsets)) < 3 * segment_rows


@pytest.mark.parametrize("segment_rows", [25, 10_000])
def test_scan_as_of_matches_point_in_time_snapshots(spark, segment_rows):
    rng = random.Random(12)

    def generate_row(row_id: int) -> tuple:
        return (
            row_id,
            rng.choice("aaab"),
            rng.randrange(6),
            rng.choice([None, -1, 2, 3, 5, 8]),
        )

    versions = [[*generate_row(row_id), None, None] for row_id in range(100)]
    current_versions = dict(enumerate(versions))
    expected = []
    for valid_from in sorted(rng.sample(range(-40, 900), 90)):
        row = generate_row(rng.randrange(120))
        current_versions.get(row[0], [None])[-1] = valid_from
        versions.append([*row, valid_from, None])
        current_versions[row[0]] = versions[-1]
        snapshot = sorted(tuple(version[:4]) for version in current_versions.values())
        expected.append(reference_scan(snapshot)[snapshot.index(row)])
    with configured(spark, {SEGMENT_ROWS: segment_rows}):
        versions_df = create_small_table(
            spark, versions, f"{SCHEMA}, valid_from bigint, valid_to bigint"
        )
        result_df = scan_as_of(versions_df, ["site"], ["day", "row_id"], MEASURES)
    assert values(result_df, *MEASURES, by="valid_from") == expected


@pytest.fixture
def rows_and_lookup(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "id * 10 AS found")
    return spark.range(9000).selectExpr("id AS row_id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, rows_and_lookup, how
):
    df, lookup_df = rows_and_lookup
    with configured(spark, {SEGMENT_ROWS: 20, **NO_BROADCAST}):
        joined_df = salted_join(df, lookup_df, "key", how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert max_partition_fraction(joined_df) < 0.25


def test_lookup_is_broadcast_only_within_row_limit(spark, rows_and_lookup):
    df, lookup_df = rows_and_lookup
    for limit, is_shuffled in ((4500, False), (4499, True)):
        with configured(spark, {BROADCAST_ROWS: limit, **NO_BROADCAST}):
            plan = get_physical_plan(lookup_join(df, lookup_df, "key"))
            assert ("SortMergeJoin" in plan) == is_shuffled


def test_scan_as_of_does_not_replicate_rows_for_changes_in_other_groups(
    spark, monkeypatch
):
    row_counts = []

    def scan_spy(df, *args):
        row_counts.append(df.count())
        return scan(df, *args)

    monkeypatch.setattr(as_of, "scan", scan_spy)
    versions_df = spark.range(200).selectExpr(
        "id AS row_id",
        "nullif(id, 7) AS site",
        "id * 1000 AS valid_from",
        "bigint(NULL) valid_to",
    )
    result_df = scan_as_of(versions_df, ["site"], ["row_id"], {"place": RowIndex()})
    assert values(result_df, "place") == [0] * 200
    assert max(row_counts) == 2 * 200


def test_row_numbering_sorts_once_with_bounded_partition_size(spark, monkeypatch):
    plans = []
    original_checkpoint = ordered.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(ordered, "checkpoint", checkpoint_spy)
    with configured(spark, {SEGMENT_ROWS: 50}):
        numbered_df = scan(
            spark.range(4000), [], ["id"], {"place": RowIndex()}, task_rows=200
        )
    assert values(numbered_df, "place", by="id") == list(range(4000))
    assert numbered_df.rdd.getNumPartitions() == 20
    assert plans and not any("row_number" in plan for plan in plans)
