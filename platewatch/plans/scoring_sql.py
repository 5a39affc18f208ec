"""DuckDB SQL equivalents of the queries in `scoring`."""

from platewatch.plans.datasets_sql import PREPARE_MODEL_DATA
from platewatch.plans.inputs_sql import (
    ADVICE,
    IS_LATEST,
    risk_level_case_sql,
    roc_auc_sql,
)
from platewatch.schema import MODEL_FEATURES


def _latest_model_sql(name: str) -> str:
    return f"""SELECT * FROM saved_models WHERE model_name = '{name}'
        ORDER BY modified_at DESC, model_id DESC LIMIT 1"""


def _inputs(models: str, row_filter: str) -> str:
    """Build the `models`, `matrix` and `cells` CTEs, where `cells` is the unpivoted matrix."""
    return f"""models AS ({models}),
    matrix AS MATERIALIZED (SELECT * FROM ({PREPARE_MODEL_DATA}) WHERE {row_filter}),
    cells AS MATERIALIZED (
        UNPIVOT matrix ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value
    )"""


_TEST_ROWS = "data_split = 'test'"
_LATEST_ROWS = f"""row_id IN (
    SELECT row_id FROM inspections WHERE camis IS NOT NULL QUALIFY {IS_LATEST}
)"""

_SCORED = f"""nodes AS MATERIALIZED (
    SELECT *, list_position({list(MODEL_FEATURES)}, feature) AS feature_no
    FROM model_nodes SEMI JOIN models USING (model_id)
),
points AS MATERIALIZED (SELECT row_id, [{", ".join(MODEL_FEATURES)}] AS point FROM matrix),
walk AS (
    SELECT row_id, model_id, tree_no, node_no FROM points, nodes WHERE node_no = 0
    UNION ALL
    SELECT row_id, model_id, tree_no, if(point[feature_no] <= threshold, left_no, right_no)
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN points USING (row_id)
    WHERE left_no != -1
),
terms AS (
    SELECT row_id, model_id, leaf_value AS term
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE left_no = -1
    UNION ALL
    SELECT row_id, model_id, weight * (value - feature_mean) / feature_scale
    FROM cells JOIN model_weights USING (feature) SEMI JOIN models USING (model_id)
),
scored AS (
    SELECT row_id, model_id,
        if(model_name = 'random_forest', total / terms, 1 / (1 + exp(-intercept - total)))
            AS probability
    FROM (
        SELECT row_id, model_id, sum(term::DECIMAL(18, 13))::DOUBLE AS total, count(*) AS terms
        FROM terms GROUP BY ALL
    ) JOIN models USING (model_id)
)"""

SCORE_WITH_NEWEST_MODEL = f"""
WITH RECURSIVE {_inputs(_latest_model_sql("boosted_trees"), "true")}, {_SCORED}
SELECT row_id, camis, model_id, probability,
    (probability > 0.5)::INT AS prediction,
    {risk_level_case_sql("probability")} AS risk_level
FROM scored JOIN inspections USING (row_id)
"""

MODEL_RISK_CARDS = f"""
WITH RECURSIVE {_inputs(_latest_model_sql("boosted_trees"), _LATEST_ROWS)}, {_SCORED}
SELECT camis, dba, boro, cuisine_description, inspection_date, probability, prev_score,
    {risk_level_case_sql("probability")} AS risk_level,
    {risk_level_case_sql("probability", "#ff4444", "#ffaa00", "#00C851")} AS colour,
    {risk_level_case_sql("probability", "🔴", "🟡", "🟢")} AS icon,
    {risk_level_case_sql("probability", *ADVICE)} AS advice
FROM scored JOIN matrix USING (row_id) JOIN inspections USING (row_id)
"""

EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {_inputs("FROM saved_models", _TEST_ROWS)}, {_SCORED},
cases AS MATERIALIZED (
    SELECT model_id, probability, inspection_failed AS true_label
    FROM scored JOIN matrix USING (row_id)
)
SELECT model_id, model_name, model_version,
    count(probability) AS test_rows,
    avg(probability) AS mean_probability,
    avg(((probability > 0.5)::INT = true_label)::INT) AS accuracy,
    roc_auc
FROM models
LEFT JOIN cases USING (model_id)
LEFT JOIN {roc_auc_sql("cases", "model_id")} USING (model_id)
GROUP BY ALL
"""

_ATTRIBUTIONS = """attributions AS (
    SELECT row_id, feature, value, intercept,
        weight * (value - feature_mean) / feature_scale AS term,
        weight * (value - avg(value) OVER (PARTITION BY feature)) / feature_scale AS attribution
    FROM cells JOIN model_weights USING (feature) JOIN models USING (model_id)
)"""

_PER_FEATURE = ", ".join(
    f"sum(attribution) FILTER (feature = '{name}') AS {name}" for name in MODEL_FEATURES
)

LINEAR_ATTRIBUTIONS = f"""
WITH {_inputs(_latest_model_sql("logistic_regression"), _TEST_ROWS)}, {_ATTRIBUTIONS}
SELECT row_id,
    intercept + sum(term - attribution) AS base_value,
    intercept + sum(term) AS log_odds,
    {_PER_FEATURE}
FROM attributions GROUP BY row_id, intercept
"""

RESTAURANT_RISK_REASONS = f"""
WITH {_inputs(_latest_model_sql("logistic_regression"), _LATEST_ROWS)}, {_ATTRIBUTIONS}
SELECT camis,
    row_number() OVER (PARTITION BY camis ORDER BY attribution DESC, feature)::INT AS place,
    row_id, feature, value AS feature_value, attribution
FROM attributions JOIN inspections USING (row_id)
WHERE attribution > 1e-9 QUALIFY place <= 3
"""
