"""Pre-aggregation at the finest grain the dashboard needs, so its reports share one table scan.

Reports built on `add_record_weights` accept either pre-aggregated rows or individual records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trunc

from platewatch.schema import LABEL


def preaggregate_records(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Aggregate by borough, cuisine, month, grade and score, truncating dates to the month."""
    month = trunc("inspection_date", "month").alias("inspection_date")
    return df.groupBy("boro", "cuisine_description", month, "grade", "score").agg(
        count("*").alias("_rows"),
        count("camis").alias("_known"),
        F.sum(label).alias("_failed"),
    )


def add_record_weights(df: DataFrame, label: str | None = None) -> DataFrame:
    """Add record count columns, unless the input already has `_rows`.

    `_rows` counts all records. If `label` is given, `_known` counts records with a restaurant ID
    and `_failed` counts failures.
    """
    if "_rows" in df.columns:
        return df
    if label is None:
        return df.withColumn("_rows", lit(1))
    has_restaurant_id = "camis IS NOT NULL" if "camis" in df.columns else "false"
    return df.selectExpr(
        "*", "1 AS _rows", f"int({has_restaurant_id}) AS _known", f"{label} AS _failed"
    )
