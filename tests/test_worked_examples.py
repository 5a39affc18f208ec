"""Tests for rules and reports against hard-coded expected values, independent of `presets`."""

from datetime import date

import pytest

from platewatch.models import datasets, evaluation
from platewatch.models.screening import screen_features
from platewatch.operators import features, history, visits
from platewatch.operators.labels import add_label, add_score_label
from platewatch.operators.tallies import preaggregate_records
from platewatch.schema import LABEL
from platewatch.sources.tables import create_small_table
from tests.support import make_records, make_table, values


def records(spark, column_names: str, *rows):
    return make_records(spark, [dict(zip(column_names.split(), row)) for row in rows])


def get_flagged_values(rows: list, flag_col: str, value_col: str) -> list:
    return [row[value_col] for row in rows if row[flag_col]]


def test_month_season_flags_priors_and_cyclical_encoding(spark):
    months_df = records(
        spark, "inspection_date", *([date(2024, month, 1)] for month in range(1, 13))
    )
    rows = features.add_calendar_features(months_df).orderBy("row_id").collect()
    expected = {
        "is_summer": [6, 7, 8],
        "is_peak_summer": [6, 7],
        "is_winter": [1, 2, 12],
        "is_january": [1],
        "is_spring": [4, 5],
    }
    assert {
        flag: get_flagged_values(rows, flag, "inspection_month") for flag in expected
    } == expected
    assert [round(1000 * row.monthly_risk_score) for row in rows] == [
        *(613, 576, 561, 534, 537, 625),
        *(633, 573, 561, 563, 597, 547),
    ]
    assert [row.month_sin for row in rows[2::3]] == pytest.approx([1, 0, -1, 0])
    assert [row.month_cos for row in rows[2::3]] == pytest.approx([0, -1, 0, 1])
    assert (rows[2].inspection_year, rows[2].inspection_day_of_year) == (2024, 61)


def test_week_starts_on_monday_and_normalized_year_is_clipped(spark):
    week_dates = [date(2024, 1, day) for day in range(1, 8)]
    year_ends = [date(year, 12, 31) for year in range(2021, 2027)]
    dates_df = records(
        spark, "inspection_date", *([day] for day in week_dates + year_ends)
    )
    rows = features.add_calendar_features(dates_df).orderBy("row_id").collect()
    assert [row.inspection_day_of_week for row in rows[:7]] == list(range(7))
    expected = {"is_monday": [0], "is_friday": [4], "is_weekend": [5, 6]}
    assert {
        flag: get_flagged_values(rows[:7], flag, "inspection_day_of_week")
        for flag in expected
    } == expected
    assert [row.year_normalized for row in rows[7:]] == pytest.approx(
        [0, 0, 1 / 3, 2 / 3, 1, 1]
    )


def test_adds_borough_priors_and_centres(spark):
    expected = [
        ("MANHATTAN", 0.537, 40.7831, -73.9712),
        ("brooklyn", 0.590, 40.6782, -73.9442),
        ("QUEENS", 0.604, 40.7282, -73.7949),
        ("BRONX", 0.602, 40.8448, -73.8648),
        ("STATEN ISLAND", 0.606, 40.5795, -74.1502),
        ("ELSEWHERE", 0.575, None, None),
    ]
    features_df = features.add_borough_features(records(spark, "boro", *expected))
    columns = ("boro", "borough_risk_score", "centre_latitude", "centre_longitude")
    assert values(features.add_borough_centres(features_df), *columns) == expected


def test_cuisine_flags_match_on_full_name(spark):
    high_risk = ["THAI", "indian", "ASIAN/ASIAN FUSION", "MIDDLE EASTERN", "CHINESE"]
    low_risk = ["DONUTS", "HAMBURGERS", "TEX-MEX", "SANDWICHES"]
    cuisines = [
        *high_risk,
        *low_risk,
        "CARIBBEAN",
        "FROZEN DESSERTS",
        "CHINESE/CUBAN",
        None,
    ]
    cuisines_df = records(
        spark, "cuisine_description", *([cuisine] for cuisine in cuisines)
    )
    rows = features.add_cuisine_flags(cuisines_df).orderBy("row_id").collect()
    assert (
        get_flagged_values(rows, "is_high_risk_cuisine", "cuisine_description")
        == high_risk
    )
    assert (
        get_flagged_values(rows, "is_low_risk_cuisine", "cuisine_description")
        == low_risk
    )


def test_inspection_type_can_set_multiple_flags(spark):
    expected = [
        ("Pre-permit / initial", 1, 0, 0),
        ("Cycle Visit / Re-inspection", 1, 1, 0),
        ("reinspection after a Complaint", 0, 1, 1),
        ("Re inspection", 0, 0, 0),
        (None, 0, 0, 0),
    ]
    features_df = features.add_inspection_type_flags(
        records(spark, "inspection_type", *expected)
    )
    flag_cols = ("is_initial_inspection", "is_reinspection", "is_complaint_inspection")
    assert values(features_df, "inspection_type", *flag_cols) == expected


def test_violation_codes_match_exactly_and_set_inspection_level_flags(spark):
    pest_codes = ["04L", "04M", "04N", "08A"]
    temp_codes = ["02B", "02G"]
    other_codes = ["04A", "04H"]
    codes_by_restaurant = enumerate(
        [[*pest_codes, "10F"], [*temp_codes, None], other_codes, ["04l", " 02B"]]
    )
    violations = [
        (camis, code) for camis, codes in codes_by_restaurant for code in codes
    ]
    df = history.add_violation_features(
        records(spark, "camis violation_code", *violations)
    ).orderBy("row_id")
    rows = df.collect()
    assert (
        get_flagged_values(rows, "has_pest_violation", "violation_code") == pest_codes
    )
    assert (
        get_flagged_values(rows, "has_temp_violation", "violation_code") == temp_codes
    )
    high_risk_codes = pest_codes + temp_codes + other_codes
    assert (
        get_flagged_values(rows, "has_high_risk_violation", "violation_code")
        == high_risk_codes
    )
    assert get_flagged_values(rows, "any_pest_violation", "camis") == [0] * 5
    assert get_flagged_values(rows, "any_temp_violation", "camis") == [1] * 3
    assert (
        get_flagged_values(rows, "any_high_risk_violation", "camis")
        == [0] * 5 + [1] * 3 + [2] * 2
    )


@pytest.fixture(scope="module")
def city(spark):
    """Return six labelled records. Records 1, 3 and 5 fail, but only 1 and 5 fail by score."""
    records_df = records(
        spark,
        "camis boro cuisine_description inspection_date score grade critical_flag violation_code",
        (1, "BRONX", "THAI", date(2023, 1, 2), 14.0, "B", "NOT CRITICAL", "10F"),
        (1, "BRONX", "THAI", date(2024, 1, 1), 13.0, "A", None, "10F"),
        (2, "BRONX", "PIZZA", date(2024, 1, 6), 5.0, "A", "CRITICAL", "04L"),
        (3, "QUEENS", "PIZZA", date(2024, 1, 6), None, None, "NOT CRITICAL", "02B"),
        (None, "QUEENS", "THAI", date(2024, 3, 4), 28.0, "C", None, None),
        (4, "QUEENS", None, date(2024, 3, 4), 0.0, "A", None, None),
    )
    return add_score_label(add_label(records_df))


@pytest.fixture(params=["records", "tallies"])
def summed(request, city):
    """Return the `city` records, either unchanged or pre-aggregated."""
    return city if request.param == "records" else preaggregate_records(city)


def test_class_weights_balance_each_split(city):
    balance_df = datasets.class_balance(datasets.add_split(city))
    columns = ("data_split", LABEL, "class_weight", "passed_per_failed")
    assert values(balance_df, *columns, by=list(columns)) == [
        ("test", 0, pytest.approx(5 / 6), 1.5),
        ("test", 1, 1.25, 1.5),
        ("train", 1, 1.0, 0.0),
    ]


def test_reinspection_outcomes_and_violation_recurrence(spark):
    df = records(
        spark,
        "camis inspection_date score inspection_type violation_code",
        (1, date(2024, 1, 1), 14.0, "Cycle", "04L"),
        (1, date(2024, 1, 1), 14.0, "Cycle", "04L"),
        (1, date(2024, 1, 11), 13.0, "Re-inspection", "04L"),
        (2, date(2024, 1, 1), 30.0, "Cycle", "10F"),
        (2, date(2024, 1, 21), 14.0, "Re-inspection", None),
        (3, date(2024, 1, 1), 20.0, "Cycle", "04L"),
        (3, date(2024, 2, 1), 13.0, "Cycle", "02B"),
    )
    assert visits.compute_reinspection_outcomes(add_label(df)).collect() == [
        (2024, 3, 2, 1, 0.5, 15.0)
    ]
    assert sorted(visits.violation_recurrence(add_label(df)).collect()) == [
        ("02B", 1, 1, 0, 0, 0, None, None, None),
        ("04L", 3, 2, 2, 1, 0, 0.5, 0.0, 0.0),
        ("10F", 1, 1, 1, 0, 1, 0.0, 1.0, 3.0),
    ]


def test_priority_list_ranks_restaurants_uninspected_for_over_a_year_by_failure_rate(
    spark,
):
    records_df = records(
        spark,
        "camis inspection_date score",
        (1, date(2023, 1, 1), 20.0),
        (2, date(2022, 12, 31), 20.0),
        (3, date(2020, 1, 1), 20.0),
        (3, date(2022, 1, 1), 0.0),
        (4, date(2022, 12, 1), 20.0),
    )
    priority_df = visits.build_priority_list(add_label(records_df), date(2024, 1, 1))
    assert values(priority_df, "camis", "days_waiting", "risk_level", by="place") == [
        (4, 396, "HIGH"),
        (2, 366, "HIGH"),
        (3, 730, "MEDIUM"),
    ]


def test_classification_report(spark):
    cases = [(1, 0.9), (1, 0.51), (1, 0.5), (0, 0.6), (0, 0.1), (1, 0.0)]
    scored_df = make_table(
        spark, "scored_cases", [{"true_label": y, "probability": p} for y, p in cases]
    )
    report = {
        row.report_line: row[2:]
        for row in evaluation.classification_report(scored_df).collect()
    }
    assert report == {
        "Pass": pytest.approx((1 / 3, 1 / 2, 2 / 5, 2)),
        "Fail": pytest.approx((2 / 3, 1 / 2, 4 / 7, 4)),
        "accuracy": (None, None, 1 / 2, 6),
        "macro avg": pytest.approx((1 / 2, 1 / 2, 17 / 35, 6)),
        "weighted avg": pytest.approx((5 / 9, 1 / 2, 18 / 35, 6)),
    }


def test_feature_screening_counts_ties_as_half_in_roc_auc(spark):
    train_rows = [
        ("train", 1, 3.0),
        ("train", 1, 0.3),
        ("train", 0, 0.1 + 0.2),
        ("train", 0, 0.0),
    ]
    schema = f"data_split string, {LABEL} int, prev_score double"
    matrix_df = create_small_table(spark, [*train_rows, ("test", 1, 5.0)], schema)
    matrix_df = matrix_df.selectExpr("*", "1D AS is_summer")
    screening_df = screen_features(matrix_df)
    assert values(
        screening_df, "roc_auc", "strength", by=["data_split", "feature"]
    ) == [
        (None, None),
        (None, None),
        (0.5, 0.0),
        (0.875, 0.75),
    ]
