"""Forecasting and backtesting: evaluate models on inspections after their training period."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewatch import presets
from platewatch.models.datasets import (
    IS_TEST,
    IS_TRAINING,
    add_split,
    numeric_feature_exprs,
)
from platewatch.models.evaluation import as_cases, evaluate
from platewatch.models.families import LOGISTIC, ModelFamily
from platewatch.models.training import TrainingSet
from platewatch.operators import features, visits
from platewatch.operators.encoders import RiskRates
from platewatch.operators.labels import add_label
from platewatch.schema import LABEL
from platewatch.session import map_concurrently
from platewatch.sources.scratch import checkpoint
from platewatch.sources.tables import create_small_table

_KNOWN_IN_ADVANCE = (
    "boro",
    "zipcode",
    "nta",
    "community_board",
    "cuisine_description",
    "inspection_type",
)

# Log-transform counts and intervals so one frequently inspected site does not dominate the scale.
_DERIVED_INPUTS = {
    "has_no_history": "int(historical_avg_score IS NULL)",
    "log_prev_inspections": "log1p(prev_inspection_count)",
    "log_days_since_last": "log1p(days_since_last_inspection)",
    "log_consecutive_fails": "log1p(consecutive_fails)",
    "log_consecutive_passes": "log1p(consecutive_passes)",
    "log_critical_rate": "log1p(try_divide(historical_critical_count, prev_inspection_count))",
}
FORECAST_INPUTS = (
    *_DERIVED_INPUTS,
    "historical_fail_rate",
    "historical_avg_score",
    "historical_max_score",
    "prev_score",
    "month_sin",
    "month_cos",
    "is_weekend",
    "year_normalized",
    "borough_risk_score",
    "zipcode_risk_score",
    "nta_risk_score",
    "community_board_risk_score",
    "cuisine_risk_score",
    *presets.INSPECTION_TYPE_FLAGS,
)

_BACKTEST_CASES_SCHEMA = (
    f"test_year int, train_rows bigint, {LABEL} int, probability double"
)


def forecast_matrix(
    records: DataFrame, test_year: int = presets.FIRST_TEST_YEAR
) -> DataFrame:
    """Build one row per inspection, using only features known before it takes place.

    These cover its date, type, location and cuisine, and the restaurant's inspection history. Area
    and cuisine risk rates are fitted only on inspections before `test_year`.
    """
    known_cols = ", ".join(
        name for name in _KNOWN_IN_ADVANCE if name in records.columns
    )
    aggregated_df = visits.aggregate_by_inspection(
        add_label(records),
        expr("min(row_id) AS row_id"),
        expr(f"min_by(struct({known_cols}), row_id) AS known"),
    )
    history_df = (
        visits.add_inspection_history(aggregated_df)
        .select("*", "known.*")
        .drop("known")
    )
    inspections = checkpoint(add_split(history_df, test_year))
    features_df = (
        features.add_risk_scores(
            inspections, RiskRates.learn(inspections.filter(IS_TRAINING))
        )
        .transform(features.add_text_features)
        .transform(features.add_calendar_features)
        .withColumns({name: expr(formula) for name, formula in _DERIVED_INPUTS.items()})
    )
    feature_cols = [name for name in FORECAST_INPUTS if name in features_df.columns]
    return features_df.selectExpr(
        "row_id",
        "camis",
        "inspection_date",
        "data_split",
        LABEL,
        *numeric_feature_exprs(features_df, feature_cols),
    )


def forecast(
    records: DataFrame,
    test_year: int = presets.FIRST_TEST_YEAR,
    family: ModelFamily = LOGISTIC,
) -> DataFrame:
    """Predict failure probabilities from `test_year` onward, using only pre-inspection features."""
    matrix = checkpoint(forecast_matrix(records, test_year))
    feature_cols = [name for name in FORECAST_INPUTS if name in matrix.columns]
    model = TrainingSet(matrix.filter(IS_TRAINING), features=feature_cols).fit(family)
    scored_df = model.score(matrix.filter(IS_TEST), ["camis", "inspection_date", LABEL])
    return scored_df.drop("prediction")


def backtest(
    matrix: DataFrame, years: Sequence[int], family: ModelFamily = LOGISTIC
) -> DataFrame:
    """For each year, train on all earlier rows and test on that year alone.

    `matrix` must be a model matrix that includes `inspection_year`, and should be materialized or
    cheap to compute. Years whose training or test rows lack either class are skipped.
    """
    spark = matrix.sparkSession
    empty_df = create_small_table(spark, [], _BACKTEST_CASES_SCHEMA)
    training_sets = dict(
        zip(years, TrainingSet.before(matrix, "inspection_year", years))
    )

    def score_year(year: int) -> DataFrame:
        training_set = training_sets[year]
        if not training_set.has_both_classes():
            return empty_df
        scored_df = training_set.fit(family).score(
            matrix.filter(f"inspection_year = {year}")
        )
        return scored_df.selectExpr(
            f"{year} AS test_year",
            f"{training_set.size()}L AS train_rows",
            LABEL,
            "probability",
        )

    cases = reduce(
        DataFrame.unionByName, map_concurrently(spark, score_year, years), empty_df
    )
    metrics_df = evaluate(as_cases(cases), ["test_year", "train_rows"])
    return metrics_df.filter("roc_auc IS NOT NULL").selectExpr(
        "test_year",
        "train_rows",
        "case_count AS test_rows",
        "failed_cases AS test_failed",
        "accuracy",
        "roc_auc",
    )
