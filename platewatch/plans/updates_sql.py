"""DuckDB SQL equivalents of the queries in `updates`."""

import re

from platewatch.plans.evaluation_sql import CASES
from platewatch.plans.ingestion_sql import INGEST_API_RECORDS
from platewatch.plans.inputs_sql import (
    BOROUGH_PRIOR,
    PRECEDING_ROWS_FRAME,
    IS_LATEST,
    LABELLED_CTE,
    TIMELINE_WINDOW,
    risk_level_case_sql,
)
from platewatch.plans.scoring_sql import SCORE_WITH_NEWEST_MODEL

_MERGED = """winners AS (
    FROM inspection_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY pulled_at DESC, update_id DESC) = 1
),
merged AS (FROM winners UNION ALL BY NAME FROM inspections ANTI JOIN winners USING (row_id))"""

MERGE_DAILY_UPDATES = f"""
WITH {_MERGED}
SELECT row_id,
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN row_id IN (SELECT row_id FROM inspections) THEN 'replaced'
        ELSE 'added' END AS change_kind,
    * EXCLUDE (row_id, pulled_at)
FROM merged
"""


def _latest_risk_sql(table: str) -> str:
    scoring_sql = re.sub(r"\binspections\b", table, SCORE_WITH_NEWEST_MODEL)
    return f"""
    SELECT scores.*, list_position(['LOW', 'MEDIUM', 'HIGH'], risk_level) AS level
    FROM ({scoring_sql}) scores JOIN {table} USING (row_id, camis) QUALIFY {IS_LATEST}
    """


DAILY_RISK_REFRESH = f"""
WITH {_MERGED}
SELECT camis, model_id,
    old.row_id AS old_row_id, old.probability AS old_probability, old.risk_level AS old_risk_level,
    new.row_id AS new_row_id, new.probability AS new_probability, new.risk_level AS new_risk_level,
    CASE WHEN old.level IS NULL THEN 'new' WHEN new.level IS NULL THEN 'gone'
        ELSE ['down', 'same', 'up'][sign(new.level - old.level) + 2] END AS movement
FROM ({_latest_risk_sql("inspections")}) old
FULL JOIN ({_latest_risk_sql("merged")}) new USING (camis, model_id)
"""

STREAM_UPSERT_UPDATES = f"WITH {_MERGED} SELECT row_id, * EXCLUDE row_id FROM merged"

REFRESH_HISTORY_AFTER_UPDATES = f"""
WITH {_MERGED}, {LABELLED_CTE.replace("FROM inspections", "FROM merged")},
touched AS (
    SELECT camis FROM winners UNION SELECT camis FROM inspections SEMI JOIN winners USING (row_id)
)
SELECT row_id, camis,
    count(*) OVER earlier AS prev_inspection_count,
    avg(inspection_failed) OVER earlier AS historical_fail_rate,
    last_value(score) OVER earlier AS prev_score,
    inspection_date - max(inspection_date) OVER earlier AS days_since_last_inspection,
    coalesce(update_id IS NOT NULL OR camis IN (FROM touched), false) AS refreshed
FROM labelled WINDOW earlier AS ({TIMELINE_WINDOW} {PRECEDING_ROWS_FRAME})
"""

STREAM_INGEST_API_RECORDS = f"SELECT * EXCLUDE record_id FROM ({INGEST_API_RECORDS})"

STREAM_HIGH_RISK_ALERTS = """
SELECT DISTINCT camis, inspection_date,
    CASE WHEN violation_code IN ('04L', '04M', '04N', '08A') THEN 'pest'
        WHEN violation_code IN ('02B', '02G') THEN 'temperature'
        WHEN violation_code IN ('04A', '04H') THEN 'contamination' END AS alert_kind
FROM inspection_updates WHERE camis IS NOT NULL AND alert_kind IS NOT NULL
"""


def _stored_fail_rate_sql(area_col: str) -> str:
    return f"""(
        SELECT avg(inspection_failed) FROM labelled WHERE {area_col} = arrived.{area_col}
        HAVING count(*) >= 20
    )"""


STREAM_ENCODE_UPDATES = f"""
WITH {LABELLED_CTE}
SELECT update_id, row_id,
    coalesce({_stored_fail_rate_sql("zipcode")}, {BOROUGH_PRIOR}) AS zipcode_risk_score,
    coalesce({_stored_fail_rate_sql("nta")}, {_stored_fail_rate_sql("zipcode")}, {BOROUGH_PRIOR}) AS nta_risk_score,
    coalesce({_stored_fail_rate_sql("community_board")}, 0.575) AS community_board_risk_score
FROM (SELECT DISTINCT * FROM inspection_updates) arrived
"""

STREAM_MONTHLY_TREND = f"""
WITH {LABELLED_CTE}
SELECT strftime(inspection_date, '%Y-%m') AS year_month, boro, count(*) AS row_count,
    sum(inspection_failed)::BIGINT AS failed_rows, avg(inspection_failed) AS fail_rate,
    avg(score) AS avg_score
FROM labelled GROUP BY ALL
"""

STREAM_MODEL_MONITOR = f"""
WITH {CASES}
SELECT model_name, strftime(inspection_date, '%Y-%m') AS year_month,
    count(*) FILTER (prediction = 1 AND true_label = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND true_label = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND true_label = 1) AS false_negatives,
    count(*) FILTER (prediction = 0 AND true_label = 0) AS true_negatives,
    avg((prediction = true_label)::INT) AS accuracy
FROM cases WHERE inspection_date IS NOT NULL GROUP BY ALL
"""

STREAM_RESTAURANT_RISK = f"""
WITH {LABELLED_CTE}
SELECT camis, count(*) AS row_count, avg(inspection_failed) AS fail_rate, max(score) AS worst_score,
    max(inspection_date) AS last_date,
    last(score ORDER BY inspection_date, row_id) AS last_score,
    length(regexp_extract(
        string_agg(inspection_failed, '' ORDER BY inspection_date, row_id), '1*$'
    )) AS current_fail_streak,
    {risk_level_case_sql("fail_rate")} AS risk_level
FROM labelled WHERE camis IS NOT NULL GROUP BY camis
"""
