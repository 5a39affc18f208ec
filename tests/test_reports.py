"""Test edge cases, error bounds and query plans for reports, lookups and approximations."""

import re
from datetime import date

import numpy as np
import pytest
from platewatch.operators.history import add_history_features
from platewatch.operators.sampling import stratified_sample
from platewatch.plans import dashboard, dashboard_sql
from platewatch.plans.inputs import load_labelled_records
from tests.support import (
    assert_same_rows,
    make_records,
    get_physical_plan,
    run_sql,
    values,
)


def make_records_with_scores(spark, *scores):
    return make_records(spark, [{"score": score} for score in scores])


def test_slice_row_counts_match_totals_and_filters_are_pushed_down(spark, data_dir):
    totals = {
        row[:3]: row.row_count
        for row in dashboard.slice_totals(spark, data_dir).collect()
    }
    for slice_key in [
        ("All", "All", "All"),
        ("All", "PIZZA", "1900"),
        ("BRONX", "AMERICAN", "2024"),
    ]:
        slice_df = dashboard.slice_rows(spark, data_dir, *slice_key)
        assert slice_df.count() == totals.get(slice_key, 0)
    plan = get_physical_plan(slice_df, "formatted")
    for predicate in (
        "EqualTo(boro,BRONX)",
        "AMERICAN)",
        "LessThan(inspection_date,2025-01-01)",
    ):
        assert predicate in plan


def test_cuisine_ranking_reads_five_columns_and_shuffles_once(spark, data_dir):
    ranking_df = dashboard.riskiest_cuisines(spark, data_dir)
    read_schema = re.search(
        "ReadSchema: (.*)", get_physical_plan(ranking_df, "formatted")
    )[1]
    expected_columns = [
        "camis",
        "cuisine_description",
        "critical_flag",
        "score",
        "grade",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
    assert get_physical_plan(ranking_df).count("Exchange") == 1


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    exact = run_sql(
        any_dir,
        f"""WITH {dashboard_sql.SLICED}
        SELECT boro, inspection_year, list(score ORDER BY score) AS scores FROM sliced
        WHERE cuisine_description = 'All' AND score IS NOT NULL GROUP BY ALL""",
    )
    scores_by_slice = {
        (row["boro"], row["inspection_year"]): row["scores"]
        for row in exact.to_pylist()
    }
    estimates = dashboard.approx_score_quantiles(spark, any_dir).collect()
    assert len(estimates) == 5 * len(scores_by_slice)
    for row in estimates:
        scores = np.array(scores_by_slice[row.boro, row.inspection_year])
        ranks = np.flatnonzero(scores == row.approx_score) + 1
        assert row.scored_rows == len(scores)
        assert (
            abs(ranks - row.percent_point * len(scores) / 100).min()
            <= 0.005 * len(scores) + 1
        )


def test_sample_allocates_by_largest_remainder_and_breaks_ties_by_stratum(spark):
    sizes = {"QUEENS": 5, "BRONX": 1, "MANHATTAN": 3, "BROOKLYN": 1}
    records_df = make_records(
        spark, [{"boro": boro} for boro, n in sizes.items() for _ in range(n)]
    )
    sampled_rows = values(
        stratified_sample(records_df, 4),
        "boro",
        "draw_no",
        "stratum_rows",
        "drawn_rows",
    )
    assert sorted(sampled_rows) == [
        ("BRONX", 1, 1, 1),
        ("MANHATTAN", 1, 3, 1),
        ("QUEENS", 1, 5, 2),
        ("QUEENS", 2, 5, 2),
    ]
    assert_same_rows(
        stratified_sample(records_df).select(*records_df.columns), records_df
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, data_dir
):
    df = load_labelled_records(spark, data_dir).drop("inspection_failed")
    sample = stratified_sample(df).toArrow()
    sample_ids = set(sample["row_id"].to_pylist())
    all_ids = values(df, "row_id")
    assert len(sample_ids) == len(sample) == 5000
    expected_sizes = sample["stratum_rows"].to_numpy() * 5000 / len(all_ids)
    assert abs(sample["drawn_rows"].to_numpy() - expected_sizes).max() < 1
    assert len(sample_ids & set(all_ids[: len(all_ids) // 2])) == pytest.approx(
        2500, abs=120
    )
    assert_same_rows(stratified_sample(df.repartition(5)), sample)
    other_seed_ids = set(values(stratified_sample(df, seed=1), "row_id"))
    assert len(sample_ids & other_seed_ids) == pytest.approx(
        5000**2 / len(all_ids), abs=120
    )


@pytest.fixture(scope="module")
def renamed(spark):
    """Synthetic restaurants, one of which changed its name."""
    return make_records(
        spark,
        [
            {"camis": 1, "dba": "BANANA BAR", "inspection_date": date(2020, 1, 1)},
            {"camis": 1, "dba": "NEW BANANA BAR", "inspection_date": date(2021, 1, 1)},
            {"camis": 1, "dba": "100% JUICE", "inspection_date": date(2022, 1, 1)},
            {"camis": 2, "dba": "CAFÉ (B.A.R)"},
            {"camis": None, "dba": "BAR"},
            {"camis": 3, "dba": None},
            {"camis": 4, "dba": ""},
        ],
    )
