"""Univariate feature screening: how well each feature separates failed from passed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from platewatch.functions.sql import literals
from platewatch.models.datasets import feature_names
from platewatch.operators.ordered import PrecedingAggregate, scan
from platewatch.schema import LABEL
from platewatch.sources.scratch import materialize


def screen_features(matrix: DataFrame, decimals: int = 9) -> DataFrame:
    """Compute class counts, class means and exact ROC AUC per split and feature of a model matrix.

    `strength` ranges from 0 (uninformative) to 1 (perfect separation, in either direction). Values
    are tied if they are equal when rounded to `decimals` places. All features are processed in one
    pass, which shuffles only their distinct values.
    """
    features = feature_names(matrix)
    group_by = ["data_split", "feature_no"]
    exploded_features = posexplode(array(*features)).alias("feature_no", "value")
    value_counts_df = materialize(
        matrix.select("data_split", LABEL, exploded_features)
        .groupBy(*group_by, expr(f"rint(value * 1e{int(decimals)}) AS level"))
        .agg(
            expr(f"sum({LABEL}) AS failed"),
            expr(f"sum(1 - {LABEL}) AS passed"),
            expr(f"sum(value * {LABEL}) AS failed_total"),
            expr(f"sum(value * (1 - {LABEL})) AS passed_total"),
        ),
        "levels",
    )
    concordant_pairs = "sum(failed * (coalesce(below, 0) + passed / 2))"
    return (
        scan(
            value_counts_df,
            group_by,
            ["level"],
            {"below": PrecedingAggregate("sum", "passed")},
        )
        .groupBy(
            "data_split", expr(f"array({literals(features)})[feature_no] AS feature")
        )
        .agg(
            expr("sum(failed) AS failed_rows"),
            expr("sum(passed) AS passed_rows"),
            expr("try_divide(sum(failed_total), sum(failed)) AS mean_if_failed"),
            expr("try_divide(sum(passed_total), sum(passed)) AS mean_if_passed"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(failed)) * sum(passed)) AS roc_auc"
            ),
        )
        .withColumn("strength", F.abs(2 * col("roc_auc") - 1))
    )
