"""Test labels and features on small tables with hand-calculated expected values."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr

from platewatch.functions.basic import safe_ratio
from platewatch.functions.outcomes import (
    grade_from_score,
    map_colour,
    prediction,
    risk_level,
)
from platewatch.models import datasets
from platewatch.operators import features, history
from platewatch.operators.encoders import RiskRates, add_area_risk, add_cuisine_risk
from platewatch.operators.features import FeatureFit, build_features
from platewatch.operators.labels import add_label
from platewatch.plans.directory import QUERIES
from platewatch.plans.inputs import records as stored_records
from platewatch.schema import VIOLATION_FEATURE_COLUMNS, LABEL, MODEL_FEATURES
from platewatch.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    configured,
    make_records,
    get_physical_plan,
    values,
)

NAN = float("nan")


@pytest.fixture(scope="module")
def two_restaurants(spark):
    rows = [
        (1, date(2023, 1, 2), 20.0, "CRITICAL"),
        (1, date(2023, 1, 2), 20.0, None),
        (1, date(2023, 2, 1), 8.0, None),
        (1, date(2024, 2, 2), None, None),
        (1, date(2025, 2, 1), 12.0, "CRITICAL"),
        (2, date(2023, 6, 5), 14.0, None),
    ]
    columns = ("camis", "inspection_date", "score", "critical_flag")
    return add_label(make_records(spark, [dict(zip(columns, row)) for row in rows]))


def test_history_uses_only_earlier_rows_of_same_restaurant(two_restaurants):
    feature_groups = (
        history.track_record,
        history.streaks,
        history.cadence,
        history.findings,
    )
    timeline_df = history.add_timeline_features(
        history.add_violation_flags(two_restaurants), *feature_groups
    )
    expected = {
        "prev_inspection_count": [0, 1, 2, 3, 4, 0],
        "historical_fail_rate": [None, 1, 1, 2 / 3, 1 / 2, None],
        "historical_avg_score": [None, 20, 20, 16, 16, None],
        "historical_max_score": [None, 20, 20, 20, 20, None],
        "score_trend": [None, None, 0, -12, None, None],
        "prev_score": [None, 20, 20, 8, None, None],
        "historical_critical_count": [None, 1, 1, 1, 1, None],
        "consecutive_fails": [0, 1, 2, 0, 0, 0],
        "consecutive_passes": [0, 0, 0, 1, 2, 0],
        "days_since_last_inspection": [None, 0, 30, 366, 365, None],
        "restaurant_age_days": [0, 0, 30, 396, 761, 0],
        "inspection_number_this_year": [1, 2, 3, 1, 1, 1],
        "violation_count_this_inspection": [2, 2, 1, 1, 1, 1],
        "critical_count_this_inspection": [1, 1, 0, 0, 1, 0],
    }
    assert (
        timeline_df.orderBy("row_id").select(*expected).toArrow().to_pydict()
        == expected
    )


def test_missing_history_is_imputed_with_mean_median_or_zero(two_restaurants):
    timeline_df = history.add_timeline_features(
        two_restaurants, history.track_record, history.cadence
    )
    imputed_rows = (
        history.impute_missing_history(timeline_df).orderBy("row_id").collect()
    )
    first_visit = imputed_rows[-1]
    assert first_visit.historical_fail_rate == pytest.approx(19 / 24)
    assert (
        first_visit.historical_avg_score,
        first_visit.days_since_last_inspection,
    ) == (18, 197.5)
    assert (
        first_visit.prev_score,
        first_visit.prev_failed,
        first_visit.score_trend,
    ) == (0, 0, 0)
    assert [row.inspection_overdue for row in imputed_rows] == [0, 0, 0, 1, 0, 0]


def test_rows_with_null_restaurant_id_are_not_grouped(spark):
    features_df = build_features(
        make_records(spark, [{"camis": None, "score": 20.0}] * 3)
    )
    columns = (
        "prev_inspection_count",
        "historical_fail_rate",
        "violation_count_this_inspection",
    )
    assert values(features_df, *columns) == [(0, None, 1)] * 3


def test_any_failure_condition_labels_record_as_failed(spark):
    cases = [
        ({"score": 13.5}, 0),
        ({"score": 14.0}, 1),
        ({"score": NAN}, 0),
        ({"score": 5.0, "grade": "Z"}, 1),
        ({"critical_flag": "CRITICAL"}, 1),
        ({"critical_flag": "critical", "grade": "B"}, 0),
        ({}, 0),
    ]
    records_df = make_records(spark, [fields for fields, _ in cases])
    assert values(add_label(records_df), LABEL) == [failed for _, failed in cases]
    assert set(values(add_label(records_df.select("row_id")), LABEL)) == {0}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            grade_from_score,
            {13: "A", 13.5: "B", 27: "B", 28: "C", None: None, NAN: None},
        ),
        (
            risk_level,
            {0.39: "LOW", 0.4: "MEDIUM", 0.7: "HIGH", None: "LOW", NAN: "LOW"},
        ),
        (map_colour, {0.29: "green", 0.3: "orange", 0.5: "red", None: "green"}),
        (prediction, {0.5: 0, 0.51: 1}),
        (lambda value: safe_ratio("6", value, default=-1.0), {3: 2, 0: -1, None: None}),
    ],
)
def test_thresholds(spark, function, expected):
    df = create_small_table(
        spark, list(enumerate(expected)), "row_id int, value double"
    )
    assert values(df.withColumn("result", function("value")), "result") == list(
        expected.values()
    )


def test_cuisine_maps_to_first_matching_category(spark):
    expected = {
        "LATIN AMERICAN": "AMERICAN",
        "PIZZA/ITALIAN": "EUROPEAN",
        "southeast asian": "ASIAN",
        "TEX-MEX": "OTHER",
        None: "OTHER",
    }
    records_df = make_records(
        spark, [{"cuisine_description": name} for name in expected]
    )
    categories = values(features.add_cuisine_categories(records_df), "cuisine_category")
    assert categories == list(expected.values())


def test_learned_area_risk_requires_at_least_twenty_rows(spark):
    frequent_area = {
        "zipcode": "20",
        "nta": "20",
        "community_board": "20",
        "score": 20.0,
    }
    rare_area = {"zipcode": "19", "nta": "19", "community_board": "19", "score": 20.0}
    rates = RiskRates.learn(
        add_label(make_records(spark, [frequent_area] * 20 + [rare_area] * 19))
    )
    input_df = make_records(
        spark, [frequent_area, rare_area, {"zipcode": "20"}, {"boro": "Atlantis"}]
    )
    score_columns = (
        "zipcode_risk_score",
        "nta_risk_score",
        "community_board_risk_score",
    )
    assert values(add_area_risk(input_df, rates), *score_columns) == [
        (1, 1, 1),
        (0.604, 0.604, 0.575),
        (1, 1, 0.575),
        (0.575, 0.575, 0.575),
    ]


def test_cuisine_risk_falls_back_from_prior_to_learned_to_overall_rate(spark):
    cuisines = ["THAI"] * 101 + ["BASQUE"] * 49 + ["Basque"] + ["CZECH"] * 49
    rows = [
        {"cuisine_description": name, "score": 20.0 * ("B" in name)}
        for name in cuisines
    ]
    labelled_df = add_label(make_records(spark, rows))

    def get_cuisine_risks(rates):
        scored_df = add_cuisine_risk(labelled_df, rates)
        return dict(
            scored_df.select("cuisine_description", "cuisine_risk_score").collect()
        )

    learned_risks = get_cuisine_risks(RiskRates.learn(labelled_df))
    assert learned_risks == {"THAI": 0.774, "BASQUE": 1, "Basque": 1, "CZECH": 0.25}
    assert get_cuisine_risks(None) == {
        "THAI": 0.774,
        "BASQUE": 0.575,
        "Basque": 0.575,
        "CZECH": 0.575,
    }


def test_builds_features_from_minimal_columns(two_restaurants):
    minimal_df = two_restaurants.select(
        "row_id", "camis", "inspection_date", "critical_flag"
    )
    matrix_df = datasets.model_matrix(
        build_features(minimal_df, label="bad"), label="bad"
    )
    assert values(matrix_df, LABEL, "consecutive_fails")[:3] == [(1, 0), (0, 1), (0, 0)]
    assert not {"prev_score", "zipcode_risk_score", *VIOLATION_FEATURE_COLUMNS} & set(
        matrix_df.columns
    )


def test_subset_features_with_saved_fit_match_full_dataset(spark, tiny_dir, tmp_path):
    records_df = stored_records(spark, tiny_dir)
    FeatureFit.learn(records_df).save(str(tmp_path))
    in_subset = expr("camis % 5 = 0")
    subset_df = build_features(
        records_df.filter(in_subset), fit=FeatureFit.load(spark, str(tmp_path))
    )
    assert_same_rows(
        subset_df, build_features(records_df.repartition(5)).filter(in_subset)
    )


@pytest.mark.parametrize(
    "name",
    [
        "history_features",
        "prepare_model_data",
        "risk_cards",
        "publish_dashboard_tables",
    ],
)
def test_timeline_window_is_evaluated_in_only_one_action(
    spark, tiny_dir, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    for action in ("collect", "count", "checkpoint"):
        monkeypatch.setattr(df_class, action, capture_plan(getattr(df_class, action)))
    QUERIES[name](spark, tiny_dir).count()
    assert (
        sum("windowspecdefinition(camis" in plan and "_loner" in plan for plan in plans)
        == 1
    )


def test_model_matrix_shuffles_and_sorts_once_and_fits_jit_limit(spark, tiny_dir):
    records_df = stored_records(spark, tiny_dir)
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        matrix_df = datasets.model_matrix(
            build_features(records_df, fit=FeatureFit.learn(records_df))
        )
        plan = get_physical_plan(matrix_df)
        codegen = get_physical_plan(matrix_df, "codegen")
    assert matrix_df.columns[3:] == list(MODEL_FEATURES)
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert "violation_description" not in plan
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000


def test_model_matrix_fills_missing_values_and_splits_by_year(spark):
    rows = [
        (1, date(2021, 12, 31), 0, NAN, None),
        (2, date(2022, 1, 1), 1, float("-inf"), 3),
    ]
    features_df = create_small_table(
        spark,
        rows,
        f"row_id bigint, inspection_date date, {LABEL} int, prev_score double, "
        "critical_count_this_inspection bigint",
    )
    assert datasets.model_matrix(features_df, test_year=2022).orderBy(
        "row_id"
    ).collect() == [
        (1, "train", 0, 0.0, 0.0),
        (2, "test", 1, 0.0, 3.0),
    ]
    assert datasets.model_matrix(features_df, without_findings=True).columns[3:] == [
        "prev_score"
    ]


def test_scaler_uses_population_stddev_and_round_trips(spark):
    df = create_small_table(
        spark, [(1, 1.0, 0.1), (2, 5.0, 0.1)] * 3, "row_id int, a double, b double"
    )
    scaler = datasets.Scaler.fit(df, ["a", "b"])
    assert values(scaler.apply(df).distinct(), "a", "b") == [(-1, 0), (1, 0)]
    assert datasets.Scaler.from_table(scaler.to_table(spark)) == scaler


def test_stratified_folds_assign_remainder_rows_to_first_folds(spark):
    labelled_df = add_label(make_records(spark, [{"grade": "C"}] * 7 + [{}] * 2))
    folds_df = datasets.add_folds(labelled_df, [5], ["row_id"])
    assert values(folds_df, "fold_of_5") == [0, 0, 1, 1, 2, 3, 4, 0, 1]
