"""Evaluation metrics for scored cases: rows with a 0/1 `true_label` and a `probability`.

`group_by` lists the columns that identify a model or a segment of its cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from platewatch import presets
from platewatch.functions.basic import safe_ratio
from platewatch.functions.dates import year_month
from platewatch.functions.outcomes import risk_level
from platewatch.functions.sql import literal, literals
from platewatch.operators.ordered import (
    PrecedingAggregate,
    WindowClause,
    RowIndex,
    GroupTotal,
    scan,
)
from platewatch.schema import LABEL
from platewatch.sources.scratch import checkpoint

BY_MODEL = ("model_name",)
CASE_KEY = ("case_id", "model_name")
CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
METRIC_NAMES = ("accuracy", "precision_score", "recall_score", "f1_score")

_PREDICTS_FAILURE = f"probability > {literal(presets.DECISION_THRESHOLD)}"
_TOTAL_COUNT = " + ".join(CONFUSION_COUNTS)
_CORRECT_COUNT = "true_positives + true_negatives"


def deduplicate_cases(prediction_log: DataFrame) -> DataFrame:
    """Deduplicate a prediction log by case and model. Supports batch and streaming input."""
    return prediction_log.dropDuplicates(list(CASE_KEY))


def complete_cases(prediction_log: DataFrame) -> DataFrame:
    """Return the distinct cases that have both a probability and a label."""
    return deduplicate_cases(
        prediction_log.filter("true_label IS NOT NULL AND probability IS NOT NULL")
    )


def as_cases(scored_df: DataFrame) -> DataFrame:
    """Convert a scored model matrix to cases by renaming its label column to `true_label`."""
    return scored_df.withColumnRenamed(LABEL, "true_label")


def confusion_counts(cases: DataFrame, group_by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the four confusion counts per group, with failure as the positive class."""
    return cases.groupBy(*group_by).agg(
        *_confusion_aggregates("true_label", "1 - true_label")
    )


def classification_metrics() -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 from confusion counts; 0 for a zero denominator."""
    return {
        "accuracy": safe_ratio(_CORRECT_COUNT, _TOTAL_COUNT),
        **_class_metrics("true_positives", "false_positives", "false_negatives"),
    }


def evaluate(cases: DataFrame, group_by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute counts, `classification_metrics` and exact `roc_auc` per group, reading `cases` once.

    AUC is the fraction of (failed, passed) pairs ranked correctly, with ties counting as half.
    It uses a running sum over the distinct probabilities and is null if either class is absent.
    """
    cumulative_df = scan(
        _counts_by_threshold(cases, group_by),
        group_by,
        ["_descending"],
        {"above": PrecedingAggregate("sum", "failed")},
    )
    concordant_pairs = "sum(passed * (coalesce(above, 0) + failed / 2))"
    return (
        cumulative_df.withColumn("cases", expr("failed + passed"))
        .groupBy(*group_by)
        .agg(
            expr("sum(cases) AS case_count"),
            expr("sum(failed) AS failed_cases"),
            expr("sum(probability * cases) / sum(cases) AS mean_probability"),
            *_confusion_aggregates("failed", "passed"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(failed)) * sum(passed)) AS roc_auc"
            ),
        )
        .withColumns(classification_metrics())
    )


def confusion_matrix(cases: DataFrame, group_by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return four rows per group, one for each combination of actual and predicted outcome."""
    return confusion_counts(cases, group_by).selectExpr(
        *group_by,
        """stack(4,
            'Fail', 'Fail', true_positives, 'Pass', 'Fail', false_positives,
            'Fail', 'Pass', false_negatives, 'Pass', 'Pass', true_negatives
        ) AS (actual, predicted, case_count)""",
    )


def classification_report(
    cases: DataFrame, group_by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    report_df = report_from_counts(confusion_counts(cases, group_by), group_by)
    return report_df.select(*group_by, "report_line", *METRIC_NAMES[1:], "support")


def report_from_counts(
    counts_df: DataFrame,
    group_by: Sequence[str] = BY_MODEL,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each row of confusion counts into the five rows of a classification report.

    Each row also includes `predicted_rows` and `right_rows`, and ends with `extra_cols`.
    """

    def build_class_struct(tp: str, fp: str, fn: str) -> Column:
        metrics = _class_metrics(tp, fp, fn)
        return struct(
            expr(f"{tp} + {fn} AS support"),
            expr(f"{tp} + {fp} AS predicted_rows"),
            expr(f"{tp} AS right_rows"),
            *(value.alias(name) for name, value in metrics.items()),
        )

    def build_average_row(name: str, formula: str) -> str:
        values = ", ".join(formula.format(score=metric) for metric in METRIC_NAMES[1:])
        return f"'{name}', cases, cases, {_CORRECT_COUNT}, {values}"

    value_cols = ("support", "predicted_rows", "right_rows", *METRIC_NAMES[1:])
    weighted_avg = (
        "(passed.{score} * passed.support + failed.{score} * failed.support) / cases"
    )
    report_rows = [
        f"'Pass', {', '.join(f'passed.{name}' for name in value_cols)}",
        f"'Fail', {', '.join(f'failed.{name}' for name in value_cols)}",
        f"'accuracy', cases, cases, {_CORRECT_COUNT}, NULL, NULL, ({_CORRECT_COUNT}) / cases",
        build_average_row("macro avg", "(passed.{score} + failed.{score}) / 2"),
        build_average_row("weighted avg", weighted_avg),
    ]
    class_cols = {
        "passed": build_class_struct(
            "true_negatives", "false_negatives", "false_positives"
        ),
        "failed": build_class_struct(
            "true_positives", "false_positives", "false_negatives"
        ),
        "cases": expr(_TOTAL_COUNT),
    }
    stack_expr = (
        f"stack(5, {', '.join(report_rows)}) AS (report_line, {', '.join(value_cols)})"
    )
    metrics_df = counts_df.select(
        *group_by, *extra_cols, *CONFUSION_COUNTS
    ).withColumns(class_cols)
    return metrics_df.selectExpr(*group_by, stack_expr, *extra_cols)


def roc_curve(cases: DataFrame, group_by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return one ROC point per distinct probability, highest first, with the origin as point 0."""
    measures = {
        "earlier_points": RowIndex(),
        "failed_above": PrecedingAggregate("sum", "failed"),
        "passed_above": PrecedingAggregate("sum", "passed"),
        "all_failed": GroupTotal("failed"),
        "all_passed": GroupTotal("passed"),
    }
    point = """struct(
        earlier_points + 1 AS point_no,
        probability AS threshold,
        try_divide(coalesce(passed_above, 0) + passed, all_passed) AS false_positive_rate,
        try_divide(coalesce(failed_above, 0) + failed, all_failed) AS true_positive_rate
    )"""
    origin = """struct(
        0L AS point_no,
        double(NULL) AS threshold,
        0D AS false_positive_rate,
        0D AS true_positive_rate
    )"""
    return scan(
        _counts_by_threshold(cases, group_by), group_by, ["_descending"], measures
    ).selectExpr(
        *group_by,
        f"inline(if(earlier_points = 0, array({origin}, {point}), array({point})))",
    )


def approximate_roc_auc(
    cases: DataFrame, group_by: Sequence[str] = BY_MODEL, num_quantiles: int = 600
) -> DataFrame:
    """Approximate ROC AUC from one aggregation that reduces each class to its quantiles.

    The error is below `1.1 / num_quantiles` for any distribution of probabilities.
    """
    percentiles = literals(
        (index + 0.5) / num_quantiles for index in range(num_quantiles)
    )
    quantiles_df = cases.groupBy(*group_by, "true_label").agg(
        expr("count(*) AS cases"),
        expr(
            f"percentile_approx(probability, array({percentiles}), {20 * num_quantiles}) AS quantiles"
        ),
    )
    cumulative_passed = f"sum(1 - true_label) {WindowClause(group_by, ['probability'])}"
    tied_passed = f"sum(1 - true_label) {WindowClause([*group_by, 'probability'])}"
    has_both_classes = "min(true_label) < max(true_label)"
    return (
        quantiles_df.selectExpr(
            *group_by, "true_label", "cases", "explode(quantiles) AS probability"
        )
        .selectExpr("*", f"{cumulative_passed} - {tied_passed} / 2 AS beaten")
        .groupBy(*group_by)
        .agg(
            expr("max(cases * true_label) AS failed_cases"),
            expr("max(cases * (1 - true_label)) AS passed_cases"),
            expr(
                f"if({has_both_classes}, sum(beaten * true_label) / {num_quantiles**2}, NULL) AS approx_auc"
            ),
        )
    )


def risk_level_outcomes(
    cases: DataFrame, group_by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compare predicted and observed failure rates per risk level. Null labels are allowed."""
    return (
        cases.groupBy(*group_by, risk_level("probability").alias("risk_level"))
        .agg(
            expr("count(*) AS case_count"),
            expr("avg(probability) AS mean_probability"),
            expr("count(true_label) AS known_outcomes"),
            expr("avg(true_label) AS observed_fail_rate"),
        )
        .selectExpr(
            *group_by,
            "risk_level",
            "case_count",
            f"case_count / sum(case_count) {WindowClause(group_by)} AS case_share",
            "mean_probability",
            "known_outcomes",
            "observed_fail_rate",
        )
    )


def quality_by_segment(
    cases: DataFrame, group_by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute accuracy and ROC AUC per borough and per month to reveal weak segments and drift."""
    segments_df = (
        cases.withColumn("month", year_month("inspection_date"))
        .selectExpr(
            "*", "stack(2, 'boro', boro, 'month', month) AS (segment_kind, segment)"
        )
        .filter("segment IS NOT NULL")
    )
    keys = [*group_by, "segment_kind", "segment"]
    return evaluate(segments_df, keys).selectExpr(
        *keys,
        "case_count",
        "failed_cases / case_count AS fail_rate",
        "accuracy",
        "roc_auc",
    )


def _counts_by_threshold(cases: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the failed and passed cases at each distinct probability."""
    counts_df = cases.groupBy(*group_by, "probability").agg(
        expr("sum(true_label) AS failed"), expr("sum(1 - true_label) AS passed")
    )
    return checkpoint(counts_df).selectExpr("*", "0 - probability AS _descending")


def _confusion_aggregates(failed: str, passed: str) -> list[Column]:
    return [
        expr(f"sum(if({_PREDICTS_FAILURE}, {failed}, 0)) AS true_positives"),
        expr(f"sum(if({_PREDICTS_FAILURE}, {passed}, 0)) AS false_positives"),
        expr(f"sum(if({_PREDICTS_FAILURE}, 0, {failed})) AS false_negatives"),
        expr(f"sum(if({_PREDICTS_FAILURE}, 0, {passed})) AS true_negatives"),
    ]


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, Column]:
    return {
        "precision_score": safe_ratio(tp, f"{tp} + {fp}"),
        "recall_score": safe_ratio(tp, f"{tp} + {fn}"),
        "f1_score": safe_ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
