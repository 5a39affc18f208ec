"""Inspection-level metrics. An inspection is the set of records for one restaurant and date.

Records are rolled up to inspections with partial aggregation. Each restaurant then has at most
one row per calendar day, so standard windows are safe even for heavily skewed restaurant IDs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from platewatch import presets
from platewatch.functions.basic import safe_ratio
from platewatch.functions.outcomes import IS_CRITICAL, risk_level
from platewatch.functions.sql import literal
from platewatch.operators.features import add_inspection_type_flags
from platewatch.operators.ordered import WindowClause
from platewatch.operators.ranking import rank_rows
from platewatch.schema import LABEL

_RESTAURANT_DATE_WINDOW = WindowClause(["camis"], ["inspection_date"])


def aggregate_by_inspection(
    df: DataFrame, *extra_aggs: Column, label: str = LABEL
) -> DataFrame:
    """Aggregate outcome, score and `extra_aggs` per inspection, excluding null restaurant IDs."""
    return (
        df.filter("camis IS NOT NULL")
        .groupBy("camis", "inspection_date")
        .agg(
            expr(f"max({label}) AS {label}"),
            expr("max(score) AS score"),
            expr(f"sum(if({IS_CRITICAL}, 1, 0)) AS critical_rows"),
            *extra_aggs,
        )
    )


def summarize_inspections(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each inspection's outcome, score, violation counts and critical violation ratio."""
    count_aggs = expr("count(*) AS row_count"), expr(
        "count(violation_code) AS coded_rows"
    )
    return aggregate_by_inspection(df, *count_aggs, label=label).select(
        "camis",
        "inspection_date",
        label,
        "score",
        "row_count",
        "coded_rows",
        "critical_rows",
        safe_ratio("critical_rows", "coded_rows").alias("critical_ratio"),
        safe_ratio("score", "coded_rows").alias("points_per_violation"),
    )


def add_inspection_history(inspections_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add features from each restaurant's prior inspections to `aggregate_by_inspection` output.

    Unlike record-level history, no data from an inspection leaks into its own features.
    """
    history_window = _RESTAURANT_DATE_WINDOW.earlier

    def build_streak_expr(outcome: int) -> str:
        last_break_index = f"max(if({label} = {outcome}, NULL, prev_inspection_count)) {history_window}"
        return f"prev_inspection_count - 1 - coalesce({last_break_index}, -1)"

    indexed_df = inspections_df.selectExpr(
        "*", f"count(*) {history_window} AS prev_inspection_count"
    )
    return indexed_df.selectExpr(
        "*",
        f"avg({label}) {history_window} AS historical_fail_rate",
        f"avg(score) {history_window} AS historical_avg_score",
        f"max(score) {history_window} AS historical_max_score",
        f"coalesce(sum(critical_rows) {history_window}, 0) AS historical_critical_count",
        f"lag(score) {_RESTAURANT_DATE_WINDOW} AS prev_score",
        f"bigint(datediff(inspection_date, lag(inspection_date) {_RESTAURANT_DATE_WINDOW}))"
        " AS days_since_last_inspection",
        f"{build_streak_expr(1)} AS consecutive_fails",
        f"{build_streak_expr(0)} AS consecutive_passes",
    )


def compute_reinspection_outcomes(
    df: DataFrame, failing_score: int = presets.FAILING_SCORE
) -> DataFrame:
    """Compute yearly reinspection counts, correction rate and median wait for failing scores."""
    is_reinspection = expr("max(is_reinspection) = 1 AS is_repeat")
    failures_df = (
        aggregate_by_inspection(add_inspection_type_flags(df), is_reinspection)
        .selectExpr(
            "*",
            f"lead(struct(inspection_date, score, is_repeat)) {_RESTAURANT_DATE_WINDOW} AS next",
        )
        .filter(f"score >= {failing_score} AND NOT is_repeat")
        .selectExpr(
            "year(inspection_date) AS inspection_year",
            "if(next.is_repeat, datediff(next.inspection_date, inspection_date), NULL) AS wait",
            f"if(next.is_repeat AND next.score < {failing_score}, 1, 0) AS corrected",
        )
    )
    return (
        failures_df.groupBy("inspection_year", "wait")
        .agg(expr("count(*) AS cases"), expr("sum(corrected) AS corrected"))
        .groupBy("inspection_year")
        .agg(
            expr("sum(cases) AS failed_inspections"),
            expr("sum(if(wait IS NULL, 0, cases)) AS followed_up"),
            expr("sum(corrected) AS corrected"),
            expr("percentile(wait, 0.5, cases) AS median_wait_days"),
        )
        .select(
            "inspection_year",
            "failed_inspections",
            "followed_up",
            "corrected",
            safe_ratio("corrected", "followed_up").alias("correction_rate"),
            "median_wait_days",
        )
    )


def violation_recurrence(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute each violation code's repeat and failure rates at the restaurant's next inspection.

    `lift` is the failure rate after the code is cited divided by the rate after any inspection.
    """
    # Every inspection also counts under a null code, which gives the overall rate in the same pass.
    citations_df = (
        aggregate_by_inspection(
            df, expr("collect_set(violation_code) AS codes"), label=label
        )
        .selectExpr(
            "camis",
            "codes",
            f"lead(struct(codes, {label} AS failed)) {_RESTAURANT_DATE_WINDOW} AS next",
        )
        .selectExpr(
            "*", "explode(concat(codes, array(string(NULL)))) AS violation_code"
        )
    )
    overall_rate = "max(if(violation_code IS NULL, next_fail_rate, NULL)) OVER ()"
    return (
        citations_df.groupBy("violation_code")
        .agg(
            expr("count(*) AS cited_inspections"),
            expr("count(DISTINCT camis) AS restaurants"),
            expr("count(next) AS followed_up"),
            expr("count_if(array_contains(next.codes, violation_code)) AS cited_again"),
            expr("count_if(next.failed = 1) AS next_failed"),
        )
        .selectExpr(
            "*",
            "try_divide(cited_again, followed_up) AS repeat_rate",
            "try_divide(next_failed, followed_up) AS next_fail_rate",
        )
        .selectExpr("*", f"try_divide(next_fail_rate, {overall_rate}) AS lift")
        .filter("violation_code IS NOT NULL")
    )


def build_priority_list(
    df: DataFrame, as_of: date, limit_per_borough: int = 100, label: str = LABEL
) -> DataFrame:
    """Return each borough's top overdue restaurants by failure rate, then days since inspection."""
    inspections_df = aggregate_by_inspection(
        df, expr("max_by(struct(boro, dba), row_id) AS listing"), label=label
    )
    overdue_df = (
        inspections_df.groupBy("camis")
        .agg(
            expr("max_by(listing, inspection_date) AS listing"),
            expr("max(inspection_date) AS last_date"),
            expr(
                f"bigint(datediff({literal(as_of)}, max(inspection_date))) AS days_waiting"
            ),
            expr("count(*) AS inspection_count"),
            expr(f"avg({label}) AS fail_rate"),
        )
        .filter(f"days_waiting > {presets.OVERDUE_DAYS}")
        .select("*", "listing.*")
    )
    order = [desc("fail_rate"), desc("days_waiting"), "camis"]
    return rank_rows(overdue_df, order, limit_per_borough, within=["boro"]).select(
        "boro",
        "place",
        "camis",
        "dba",
        "last_date",
        "days_waiting",
        "inspection_count",
        "fail_rate",
        risk_level("fail_rate").alias("risk_level"),
    )
