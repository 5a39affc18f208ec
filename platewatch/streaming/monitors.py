"""Streaming monthly aggregates. State holds one row per group, and each batch is pre-aggregated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewatch.functions.dates import year_month
from platewatch.models import evaluation
from platewatch.operators.labels import add_label
from platewatch.schema import LABEL
from platewatch.streaming.runner import pre_deduplicate

TREND_KEYS = ("year_month", "boro")
MONITOR_KEYS = ("model_name", "year_month")


def aggregate_borough_trend(records: DataFrame) -> DataFrame:
    """Compute row count, failure count, failure rate and mean score per month and borough."""
    return (
        add_label(records)
        .withColumn("year_month", year_month("inspection_date"))
        .groupBy(*TREND_KEYS)
        .agg(
            expr("count(*) AS row_count"),
            expr(f"sum({LABEL}) AS failed_rows"),
            expr(f"avg({LABEL}) AS fail_rate"),
            expr("avg(score) AS avg_score"),
        )
    )


def aggregate_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and accuracy per model and month.

    State also holds every case ID, so a case is counted once however late its duplicates arrive.
    """
    dated_df = predictions.filter("inspection_date IS NOT NULL").drop("boro")
    cases = evaluation.complete_cases(pre_deduplicate(dated_df, evaluation.CASE_KEY))
    cases_with_month = cases.withColumn("year_month", year_month("inspection_date"))
    counts = evaluation.confusion_counts(cases_with_month, MONITOR_KEYS)
    return counts.withColumn(
        "accuracy", evaluation.classification_metrics()["accuracy"]
    )
