"""Queries that evaluate models from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.models import evaluation
from platewatch.sources.tables import read_table


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC for each model."""
    return evaluation.evaluate(_load_scored_cases(spark, data_dir)).select(
        "model_name", "case_count", *evaluation.METRIC_NAMES, "roc_auc"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by actual and predicted label."""
    return evaluation.confusion_matrix(_load_scored_cases(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus accuracy and averages."""
    return evaluation.classification_report(_load_scored_cases(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's exact ROC curve."""
    return evaluation.roc_curve(_load_scored_cases(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002 without sorting the prediction log."""
    return evaluation.approximate_roc_auc(_load_scored_cases(spark, data_dir))


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and ROC AUC by borough and by month."""
    return evaluation.quality_by_segment(_load_scored_cases(spark, data_dir))


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed failure rates by model and risk level."""
    cases_df = evaluation.deduplicate_cases(read_table(spark, data_dir, "scored_cases"))
    return evaluation.risk_level_outcomes(cases_df)


def _load_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.complete_cases(read_table(spark, data_dir, "scored_cases"))
