"""Queries that build labels, individual feature groups and the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from platewatch import presets
from platewatch.functions.outcomes import grade_from_score
from platewatch.jobs.modelling import write_feature_table
from platewatch.models.datasets import IS_TRAINING, add_split
from platewatch.operators import encoders, features, history, quality, visits
from platewatch.operators.history import TIMELINE_COLUMNS
from platewatch.operators.labels import add_score_label
from platewatch.plans.inputs import load_features, load_labelled_records, records
from platewatch.schema import LABEL, RECORD_FIELDS, SCORE_LABEL
from platewatch.sources.scratch import create_scratch_path
from platewatch.sources.tables import write_stage


def failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's full-rule and score-only failure labels and its score-based grade."""
    return add_score_label(load_labelled_records(spark, data_dir)).select(
        "row_id", LABEL, SCORE_LABEL, grade_from_score("score").alias("score_grade")
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the restaurant's failures, scores and critical violations before each row."""
    df = load_labelled_records(spark, data_dir).select(
        *TIMELINE_COLUMNS, LABEL, "score", "critical_flag"
    )
    return history.add_history_features(df).select(
        "row_id",
        "prev_inspection_count",
        "historical_fail_rate",
        "historical_avg_score",
        "historical_max_score",
        "score_trend",
        "prev_score",
        "prev_failed",
        "historical_critical_count",
    )


def outcome_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurant's consecutive failures or passes immediately before each row."""
    return history.add_streaks(load_labelled_records(spark, data_dir)).select(
        "row_id", "consecutive_fails", "consecutive_passes"
    )


def inspection_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inspection recency, inspection frequency and restaurant age for each row."""
    return history.add_cadence_features(
        records(spark, data_dir).select(*TIMELINE_COLUMNS)
    ).select(
        "row_id",
        "days_since_last_inspection",
        "inspection_overdue",
        "restaurant_age_days",
        "inspection_number_this_year",
    )


def violation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's violation type flags and inspection-level violation aggregates."""
    return history.add_violation_features(records(spark, data_dir)).select(
        "row_id",
        "is_critical",
        "has_pest_violation",
        "has_temp_violation",
        "has_high_risk_violation",
        "any_pest_violation",
        "any_temp_violation",
        "any_high_risk_violation",
        "violation_count_this_inspection",
        "critical_count_this_inspection",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date parts, season and weekday flags, monthly prior and year trend."""
    return features.add_calendar_features(records(spark, data_dir)).drop(*RECORD_FIELDS)


def borough_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior, one-hot encoding and centre coordinates of each row's borough."""
    features_df = features.add_borough_features(records(spark, data_dir))
    return features.add_borough_centres(features_df).drop(*RECORD_FIELDS)


def cuisine_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cuisine category and its one-hot encoding."""
    return features.add_cuisine_categories(records(spark, data_dir)).drop(
        *RECORD_FIELDS
    )


def inspection_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each row belongs to an initial inspection, a re-inspection or a complaint."""
    return features.add_inspection_type_flags(records(spark, data_dir)).drop(
        *RECORD_FIELDS
    )


def area_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each row's zip code, neighbourhood and community board as failure rates."""
    labelled_df = load_labelled_records(spark, data_dir).drop(encoders.CUISINE)
    encoded_df = encoders.add_area_risk(
        labelled_df, encoders.RiskRates.learn(labelled_df)
    )
    return encoded_df.drop(*RECORD_FIELDS, LABEL)


def cuisine_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cuisine risk score and its high- and low-risk cuisine flags."""
    labelled_df = load_labelled_records(spark, data_dir).drop(*encoders.AREAS)
    encoded_df = encoders.add_cuisine_risk(
        labelled_df, encoders.RiskRates.learn(labelled_df)
    )
    return features.add_cuisine_flags(encoded_df).drop(*RECORD_FIELDS, LABEL)


def fit_risk_encoders(
    spark: SparkSession,
    data_dir: str,
    test_year: int = presets.FIRST_TEST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Fit area and cuisine failure rates on the training years only, then save and return them."""
    train_df = add_split(load_labelled_records(spark, data_dir), test_year).filter(
        IS_TRAINING
    )
    return write_stage(
        encoders.fit_rates(train_df), output or create_scratch_path(spark, "rates")
    )


def inspection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per inspection with its outcome, score and critical violation ratio."""
    return visits.summarize_inspections(load_labelled_records(spark, data_dir))


def inspection_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restaurant history per inspection, excluding the current one to avoid leakage."""
    inspections_df = visits.aggregate_by_inspection(
        load_labelled_records(spark, data_dir)
    )
    return visits.add_inspection_history(inspections_df).drop("score", "critical_rows")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every record with its label and all features, and return the written table."""
    return write_feature_table(
        records(spark, data_dir), create_scratch_path(spark, "featured")
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and completeness of each catalogued feature in the feature table."""
    return quality.feature_coverage(load_features(spark, data_dir))
