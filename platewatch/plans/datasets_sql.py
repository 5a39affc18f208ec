"""DuckDB reference SQL for the queries in `datasets`."""

from collections.abc import Iterable

from platewatch.plans.features_sql import BUILD_FEATURE_TABLE, feature_table
from platewatch.plans.inputs_sql import LABELLED_CTE, roc_auc_sql
from platewatch.schema import VIOLATION_FEATURE_COLUMNS, MODEL_FEATURES


def _model_matrix_sql(feature_table_sql: str, features: Iterable[str]) -> str:
    return f"""
    SELECT row_id,
        if(inspection_year < 2024, 'train', 'test') AS data_split,
        inspection_failed,
        {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in features)}
    FROM ({feature_table_sql})
    """


PREPARE_MODEL_DATA = _model_matrix_sql(BUILD_FEATURE_TABLE, MODEL_FEATURES)

PREPARE_HOLDOUT_DATA = _model_matrix_sql(
    feature_table(learned_from="data_split = 'train'"),
    (name for name in MODEL_FEATURES if name not in VIOLATION_FEATURE_COLUMNS),
)

SPLIT_CLASS_WEIGHTS = f"""
WITH {LABELLED_CTE},
splits AS (
    SELECT data_split, count(*) AS split_rows, count(DISTINCT inspection_failed) AS classes,
        sum(1 - inspection_failed) / nullif(sum(inspection_failed), 0) AS passed_per_failed
    FROM labelled GROUP BY ALL
)
SELECT data_split, inspection_failed, row_count, split_rows,
    row_count / split_rows AS class_share,
    split_rows / (classes * row_count) AS class_weight,
    passed_per_failed
FROM (SELECT data_split, inspection_failed, count(*) AS row_count FROM labelled GROUP BY ALL)
JOIN splits USING (data_split)
"""

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training) AS {name}"""
    for name in MODEL_FEATURES
)

STANDARDIZE_FEATURES = f"""
WITH matrix AS MATERIALIZED ({PREPARE_MODEL_DATA}),
training AS MATERIALIZED (SELECT * FROM matrix WHERE data_split = 'train')
SELECT row_id, data_split, {_Z_SCORES} FROM matrix WHERE EXISTS (FROM training)
"""

STRATIFIED_FOLDS = f"""
WITH {LABELLED_CTE}
SELECT row_id, inspection_failed,
    (ntile(5) OVER class - 1)::INT AS fold_of_5,
    (ntile(3) OVER class - 1)::INT AS fold_of_3
FROM labelled WHERE data_split = 'train'
WINDOW class AS (PARTITION BY inspection_failed ORDER BY camis NULLS LAST, inspection_date, row_id)
"""

SCREEN_FAILURE_PREDICTORS = f"""
WITH cells AS MATERIALIZED (
    SELECT data_split, feature, value, inspection_failed AS true_label,
        round(value, 9) AS probability
    FROM (
        UNPIVOT ({PREPARE_MODEL_DATA}) ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value
    )
)
SELECT *, abs(2 * roc_auc - 1) AS strength
FROM (
    SELECT data_split, feature,
        count(*) FILTER (true_label = 1) AS failed_rows,
        count(*) FILTER (true_label = 0) AS passed_rows,
        avg(value) FILTER (true_label = 1) AS mean_if_failed,
        avg(value) FILTER (true_label = 0) AS mean_if_passed
    FROM cells GROUP BY ALL
) JOIN {roc_auc_sql("cells", "data_split, feature")} USING (data_split, feature)
"""
