"""DuckDB reference SQL for the queries in `evaluation`."""

from platewatch.plans.inputs_sql import risk_level_case_sql, roc_auc_sql

CASES = """cases AS (
    SELECT DISTINCT *, (probability > 0.5)::INT AS prediction
    FROM scored_cases WHERE true_label IS NOT NULL AND probability IS NOT NULL
)"""

_OUTCOMES = "(VALUES (0, 'Pass'), (1, 'Fail'))"

_CLASS_SCORES = f"""class_scores AS (
    SELECT *, coalesce(
        2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0
    ) AS f1_score
    FROM (
        SELECT model_name, report_line,
            coalesce(avg((true_label = class)::INT) FILTER (prediction = class), 0)
                AS precision_score,
            coalesce(avg((prediction = class)::INT) FILTER (true_label = class), 0) AS recall_score,
            count(*) FILTER (true_label = class) AS support,
            count(*) AS case_count,
            avg((prediction = true_label)::INT) AS accuracy
        FROM cases, {_OUTCOMES} outcomes (class, report_line) GROUP BY ALL
    )
)"""

MODEL_COMPARISON = f"""
WITH {CASES}, {_CLASS_SCORES}
SELECT model_name, case_count, accuracy, precision_score, recall_score, f1_score, roc_auc
FROM class_scores JOIN {roc_auc_sql("cases", "model_name")} USING (model_name)
WHERE report_line = 'Fail'
"""

CONFUSION_MATRIX = f"""
WITH {CASES}
SELECT model_name, actual, predicted,
    count(*) FILTER (true_label = was AND prediction = said) AS case_count
FROM cases, {_OUTCOMES} truth (was, actual), {_OUTCOMES} guess (said, predicted) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {CASES}, {_CLASS_SCORES}
SELECT model_name, report_line, precision_score, recall_score, f1_score, support FROM class_scores
UNION ALL
SELECT DISTINCT model_name, 'accuracy', NULL, NULL, accuracy, case_count FROM class_scores
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), case_count
FROM class_scores GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), case_count
FROM class_scores GROUP BY model_name, case_count
"""

ROC_CURVE = f"""
WITH {CASES}
SELECT DISTINCT model_name,
    dense_rank() OVER so_far AS point_no,
    probability AS threshold,
    sum(1 - true_label) OVER so_far / nullif(sum(1 - true_label) OVER model, 0)
        AS false_positive_rate,
    sum(true_label) OVER so_far / nullif(sum(true_label) OVER model, 0) AS true_positive_rate
FROM cases
WINDOW model AS (PARTITION BY model_name), so_far AS (model ORDER BY probability DESC)
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM cases
"""

MODEL_QUALITY_BY_SEGMENT = f"""
WITH {CASES},
segments AS (
    UNPIVOT (SELECT *, strftime(inspection_date, '%Y-%m') AS month FROM cases)
    ON boro, month INTO NAME segment_kind VALUE segment
)
SELECT * FROM (
    SELECT model_name, segment_kind, segment,
        count(*) AS case_count,
        avg(true_label) AS fail_rate,
        avg((prediction = true_label)::INT) AS accuracy
    FROM segments GROUP BY ALL
) NATURAL JOIN {roc_auc_sql("segments", "model_name, segment_kind, segment")}
"""

RISK_TIER_OUTCOMES = f"""
SELECT model_name, {risk_level_case_sql("probability")} AS risk_level,
    count(*) AS case_count,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS case_share,
    avg(probability) AS mean_probability,
    count(true_label) AS known_outcomes,
    avg(true_label) AS observed_fail_rate
FROM (SELECT DISTINCT * FROM scored_cases) GROUP BY model_name, risk_level
"""
