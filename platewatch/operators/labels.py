"""Pass/fail labels for inspection records."""

from pyspark.sql import DataFrame

from platewatch.functions.outcomes import failure_label
from platewatch.schema import LABEL, SCORE_LABEL


def add_label(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Add a failure label based on score, critical violation or grade."""
    return rows.withColumn(label, failure_label(rows.columns))


def add_score_label(rows: DataFrame, label: str = SCORE_LABEL) -> DataFrame:
    """Add a failure label based on score only. A null score counts as a pass."""
    return rows.withColumn(label, failure_label(["score"]))
