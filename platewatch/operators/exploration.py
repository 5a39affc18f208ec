"""Exploratory profiling of a raw export before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from platewatch.functions.dates import year_month
from platewatch.operators.cleaning import coerce_dates, coerce_numbers, empty_to_null
from platewatch.operators.labels import add_score_label
from platewatch.schema import SCORE_LABEL
from platewatch.sources.scratch import checkpoint

_UNTRUNCATED_SECTIONS = (
    "boro",
    "grade",
    "critical_flag",
    "cuisine_description",
    "season",
)


def parse_and_label(raw_df: DataFrame) -> DataFrame:
    """Parse dates and numbers and label by score, without dropping rows or standardizing text."""
    return add_score_label(coerce_numbers(coerce_dates(empty_to_null(raw_df))))


def breakdown(
    parsed_df: DataFrame, max_codes: int = 20, max_months: int = 36
) -> DataFrame:
    """Compute row count, restaurant count, mean score and failure rate per `section` and `item`.

    Only the `max_codes` most frequent violation codes and the latest `max_months` months are kept.
    """
    sections = (*_UNTRUNCATED_SECTIONS, "violation_code", "month")
    stack_args = ", ".join(f"'{name}', {name}" for name in sections)
    period_columns = {
        "month": year_month("inspection_date"),
        "season": expr("lpad(month(inspection_date), 2, '0')"),
    }
    metrics_df = checkpoint(
        parsed_df.withColumns(period_columns)
        .selectExpr(
            f"stack({len(sections)}, {stack_args}) AS (section, item)",
            "camis",
            "score",
            SCORE_LABEL,
        )
        .filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT camis) AS restaurants"),
            expr("avg(score) AS avg_score"),
            expr(f"avg({SCORE_LABEL}) AS fail_rate"),
        )
    )
    by_code_df = metrics_df.filter("section = 'violation_code'")
    by_month_df = metrics_df.filter("section = 'month'")
    return (
        metrics_df.filter(col("section").isin(*_UNTRUNCATED_SECTIONS))
        .unionByName(by_code_df.orderBy(desc("row_count"), "item").limit(max_codes))
        .unionByName(by_month_df.orderBy(desc("item")).limit(max_months))
    )


def summarize_export(parsed_df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Return one row with the export's size, date range and fraction of rows flagged `Critical`."""
    source_columns = [
        name for name in parsed_df.columns if name not in (id_column, SCORE_LABEL)
    ]
    return parsed_df.selectExpr(
        "count(*) AS total_rows",
        f"{len(source_columns)} AS total_columns",
        "min(inspection_date) AS first_date",
        "max(inspection_date) AS last_date",
        "avg(if(critical_flag = 'Critical', 1, 0)) AS critical_share",
    )
