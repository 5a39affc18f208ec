"""DuckDB reference SQL for the queries in `dashboard`."""

from platewatch.plans.features_sql import HISTORY_FEATURES
from platewatch.plans.ingestion_sql import trim_sql, upper
from platewatch.plans.inputs_sql import (
    ADVICE,
    IS_LATEST,
    LABELLED_CTE,
    VISITS_CTE,
    risk_level_case_sql,
)

_OFFERED = """offered AS (
    SELECT cuisine_description AS cuisine,
        row_number() OVER (ORDER BY count(*) DESC, cuisine_description) AS place
    FROM inspections WHERE cuisine IS NOT NULL GROUP BY cuisine QUALIFY place <= 20
)"""

# Explode each record into one row per slice (filter combination) that it matches.
SLICED = f"""{LABELLED_CTE}, {_OFFERED},
sliced AS (
    SELECT labelled.* REPLACE (in_boro AS boro, in_cuisine AS cuisine_description), inspection_year
    FROM labelled,
        unnest([boro, 'All']) boroughs (in_boro),
        unnest([cuisine_description, 'All']) cuisines (in_cuisine),
        unnest([year(inspection_date)::TEXT, 'All']) years (inspection_year)
    WHERE in_cuisine = 'All' OR in_cuisine IN (SELECT cuisine FROM offered)
)"""
_SLICE = "boro, cuisine_description, inspection_year"

OVERVIEW_KPIS = f"""
WITH {LABELLED_CTE}
SELECT count(*) AS total_rows, count(DISTINCT camis) AS unique_restaurants,
    100 * avg(inspection_failed) AS failure_percent, max(inspection_date) AS latest_date
FROM labelled
"""

MONTHLY_TREND = f"""
WITH {LABELLED_CTE}
SELECT *, fail_rate * max(record_count) OVER () AS scaled_rate
FROM (
    SELECT strftime(inspection_date, '%Y-%m') AS year_month,
        count(camis) AS record_count, avg(inspection_failed) AS fail_rate
    FROM labelled GROUP BY ALL ORDER BY year_month DESC LIMIT 24
)
"""

BOROUGH_RISK_RANKING = f"""
WITH {LABELLED_CTE}
SELECT boro, count(camis) AS record_count, 100 * avg(inspection_failed) AS failure_percent,
    row_number() OVER (ORDER BY failure_percent DESC, boro)::INT AS risk_place,
    row_number() OVER (ORDER BY record_count, boro)::INT AS volume_place
FROM labelled GROUP BY boro
"""

RISKIEST_CUISINES = f"""
WITH {LABELLED_CTE}
SELECT cuisine_description,
    row_number() OVER (ORDER BY avg(inspection_failed) DESC, cuisine_description)::INT AS place,
    count(camis) AS record_count,
    avg(inspection_failed) AS fail_rate
FROM labelled WHERE cuisine_description IS NOT NULL
GROUP BY cuisine_description HAVING record_count >= 50 QUALIFY place <= 15
"""

FILTER_CHOICES = f"""
WITH {_OFFERED}
SELECT 'cuisine' AS facet, cuisine AS choice, place::INT AS place FROM offered
UNION SELECT 'boro', boro, dense_rank() OVER (ORDER BY boro)::INT FROM inspections
UNION SELECT 'year', year(inspection_date)::TEXT,
    dense_rank() OVER (ORDER BY year(inspection_date) DESC)::INT
FROM inspections
"""

SLICE_TOTALS = f"""
WITH {SLICED}
SELECT {_SLICE}, count(*) AS row_count, avg(inspection_failed) AS fail_rate FROM sliced GROUP BY ALL
"""

SLICE_GRADE_DISTRIBUTION = f"""
WITH {SLICED}
SELECT {_SLICE}, grade, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY {_SLICE}) AS grade_share
FROM sliced WHERE grade IS NOT NULL GROUP BY {_SLICE}, grade
"""


def _slice_histograms_sql(bins: int) -> str:
    return f"""
    WITH {SLICED},
    scores AS (
        SELECT {_SLICE}, score, count(*) AS n FROM sliced WHERE score IS NOT NULL GROUP BY ALL
    ),
    ranges AS (
        SELECT {_SLICE},
            min(score) - if(count(*) = 1, 0.5, 0) AS lo, max(score) + if(count(*) = 1, 0.5, 0) AS hi
        FROM scores GROUP BY ALL
    )
    SELECT {_SLICE}, bin_no::INT AS bin_no,
        lo + (hi - lo) * (bin_no - 1) / {bins} AS lower_edge,
        lo + (hi - lo) * bin_no / {bins} AS upper_edge,
        coalesce(sum(n) FILTER (
            (score - lo) * {bins} >= (hi - lo) * (bin_no - 1)
            AND ((score - lo) * {bins} < (hi - lo) * bin_no OR bin_no = {bins})
        ), 0)::BIGINT AS row_count
    FROM ranges JOIN scores USING ({_SLICE}), generate_series(1, {bins}) bins (bin_no)
    GROUP BY ALL
    """


SLICE_SCORE_HISTOGRAM = _slice_histograms_sql(30)

SCORE_HISTOGRAM = f"""
SELECT bin_no, lower_edge, upper_edge, row_count FROM ({_slice_histograms_sql(50)})
WHERE ({_SLICE}) = ('All', 'All', 'All')
"""

SLICE_RISKIEST_CUISINES = f"""
WITH {LABELLED_CTE}
SELECT in_boro AS boro, inspection_year, cuisine_description,
    row_number() OVER (
        PARTITION BY in_boro, inspection_year
        ORDER BY avg(inspection_failed) DESC, cuisine_description
    )::INT AS place,
    count(camis) AS record_count,
    avg(inspection_failed) AS fail_rate
FROM labelled,
    unnest([boro, 'All']) boroughs (in_boro),
    unnest([year(inspection_date)::TEXT, 'All']) years (inspection_year)
WHERE cuisine_description IS NOT NULL
GROUP BY in_boro, inspection_year, cuisine_description HAVING record_count >= 50 QUALIFY place <= 15
"""

BOROUGH_PROFILE = f"""
WITH {LABELLED_CTE}
SELECT boro, count(DISTINCT camis) AS restaurants,
    round_even(1000 * sum(score) / count(score), 0) / 1000 AS avg_score,
    round_even(1000 * sum(score_failed) / count(*), 0) / 1000 AS fail_rate,
    row_number() OVER (ORDER BY fail_rate DESC, boro)::INT AS place
FROM labelled GROUP BY boro
"""

SEASONAL_FAILURE_RATES = f"""
WITH {LABELLED_CTE}
SELECT 'month' AS period_kind, month(inspection_date)::INT AS period_no,
    strftime(inspection_date, '%b') AS period_name,
    count(*) AS row_count, avg(score_failed) AS fail_rate
FROM labelled GROUP BY ALL
UNION ALL
SELECT 'weekday', (isodow(inspection_date) - 1)::INT, dayname(inspection_date),
    count(*), avg(score_failed)
FROM labelled GROUP BY ALL
"""

CRITICAL_FLAG_PROFILE = """
SELECT critical_flag, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM inspections) AS percent_of_rows,
    (SELECT 100 * count(*) FILTER (critical_flag = 'CRITICAL') / count(*) FROM inspections)
        AS critical_percent
FROM inspections WHERE critical_flag IS NOT NULL GROUP BY critical_flag
"""

RISKIEST_COMMON_CUISINES = f"""
WITH {LABELLED_CTE}
SELECT cuisine_description,
    row_number() OVER (ORDER BY avg(score_failed) DESC, cuisine_description)::INT AS place,
    count(DISTINCT camis) AS restaurants,
    avg(score_failed) AS fail_rate
FROM labelled WHERE cuisine_description IS NOT NULL
GROUP BY cuisine_description HAVING restaurants >= 100 QUALIFY place <= 20
"""

TOP_VIOLATION_CODES = """
SELECT violation_code,
    row_number() OVER (ORDER BY count(*) DESC, violation_code)::INT AS place,
    count(*) AS row_count
FROM inspections WHERE violation_code IS NOT NULL GROUP BY violation_code QUALIFY place <= 20
"""

GRADE_SCORE_AGREEMENT = f"""
WITH {LABELLED_CTE}
SELECT *, row_count / sum(row_count) OVER (PARTITION BY posted_grade) AS share_of_posted
FROM (
    SELECT coalesce(grade, '(none)') AS posted_grade,
        coalesce(score_grade, '(none)') AS score_grade,
        count(*) AS row_count, count(DISTINCT camis) AS restaurants
    FROM labelled GROUP BY ALL
)
"""

REINSPECTION_OUTCOMES = f"""
WITH {LABELLED_CTE}, {VISITS_CTE}
SELECT year(failure.inspection_date)::INT AS inspection_year,
    count(*) AS failed_inspections,
    count(*) FILTER (later.is_repeat) AS followed_up,
    count(*) FILTER (later.is_repeat AND later.score < 14) AS corrected,
    if(followed_up = 0, 0, corrected / followed_up) AS correction_rate,
    median(later.inspection_date - failure.inspection_date) FILTER (later.is_repeat)
        AS median_wait_days
FROM visits failure
ASOF LEFT JOIN visits later
    ON failure.camis = later.camis AND failure.inspection_date < later.inspection_date
WHERE failure.score >= 14 AND NOT failure.is_repeat GROUP BY inspection_year
"""

INSPECTION_PRIORITY_LIST = f"""
WITH {LABELLED_CTE}, {VISITS_CTE},
restaurants AS (
    SELECT camis, count(*) AS inspection_count, avg(inspection_failed) AS fail_rate
    FROM visits GROUP BY ALL
)
SELECT boro,
    row_number() OVER (PARTITION BY boro ORDER BY fail_rate DESC, inspection_date, camis)::INT
        AS place,
    camis, dba, inspection_date AS last_date, DATE '2025-12-12' - inspection_date AS days_waiting,
    inspection_count, fail_rate, {risk_level_case_sql("fail_rate")} AS risk_level
FROM restaurants JOIN (FROM inspections QUALIFY {IS_LATEST}) USING (camis)
WHERE days_waiting > 365 QUALIFY place <= 100
"""

SEARCH_BY_NAME = f"""
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY camis)::INT AS place,
    count(*) OVER (PARTITION BY search_id) AS match_count,
    camis, row_id, dba, boro, cuisine_description
FROM (
    FROM name_searches JOIN inspections ON contains(dba, {upper("term")})
    WHERE term != '' AND camis IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY search_id, camis ORDER BY inspection_date DESC, row_id DESC
    ) = 1
) QUALIFY place <= 10
"""

LOOKUP_BY_ID = f"""
WITH asked AS (
    SELECT lookup_id, {trim_sql("typed_id")} AS digits,
        regexp_full_match(digits, '[+-]?[0-9]+') AS is_integer
    FROM id_lookups WHERE typed_id != ''
)
SELECT lookup_id,
    CASE WHEN camis IS NOT NULL THEN 'FOUND' WHEN is_integer THEN 'NOT_FOUND' ELSE 'INVALID' END
        AS status,
    camis, row_id, dba, boro, cuisine_description, inspection_date, score, grade
FROM asked LEFT JOIN (FROM inspections QUALIFY {IS_LATEST})
    ON camis = CASE WHEN is_integer THEN try_cast(digits AS BIGINT) END
"""

RISK_CARDS = f"""
SELECT camis, dba, boro, cuisine_description, inspection_date, historical_fail_rate, prev_score,
    {risk_level_case_sql("historical_fail_rate")} AS risk_level,
    {risk_level_case_sql("historical_fail_rate", "#ff4444", "#ffaa00", "#00C851")} AS colour,
    {risk_level_case_sql("historical_fail_rate", *ADVICE)} AS advice
FROM inspections JOIN ({HISTORY_FEATURES}) USING (row_id)
WHERE camis IS NOT NULL QUALIFY {IS_LATEST}
"""

RISK_MAP_CELLS = f"""
WITH {LABELLED_CTE}
SELECT floor(latitude * 100)::BIGINT AS lat_cell, floor(longitude * 100)::BIGINT AS lon_cell,
    count(*) AS row_count, count(DISTINCT camis) AS restaurants,
    avg(inspection_failed) AS fail_rate,
    avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
    CASE WHEN fail_rate >= 0.5 THEN 'red' WHEN fail_rate >= 0.3 THEN 'orange' ELSE 'green' END
        AS colour
FROM labelled WHERE latitude != 0 AND longitude != 0 GROUP BY lat_cell, lon_cell
"""

PUBLISH_DASHBOARD_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{page}' AS page, (SELECT count(*) FROM ({sql})) AS row_count,
        count(*) AS source_rows, max(inspection_date) AS latest_date
    FROM inspections
    """
    for name, page, sql in (
        ("overview_kpis", "home", OVERVIEW_KPIS),
        ("monthly_trend", "home", MONTHLY_TREND),
        ("borough_risk_ranking", "home", BOROUGH_RISK_RANKING),
        ("risk_cards", "lookup", RISK_CARDS),
        (
            "risk_map_sample",
            "map",
            "FROM inspections WHERE latitude * longitude != 0 LIMIT 1000",
        ),
        ("filter_choices", "analytics", FILTER_CHOICES),
        ("slice_totals", "analytics", SLICE_TOTALS),
        ("slice_grade_distribution", "analytics", SLICE_GRADE_DISTRIBUTION),
        ("slice_score_histogram", "analytics", SLICE_SCORE_HISTOGRAM),
        ("slice_riskiest_cuisines", "analytics", SLICE_RISKIEST_CUISINES),
    )
)

VIOLATION_RECURRENCE = f"""
WITH {LABELLED_CTE}, {VISITS_CTE},
followed AS (
    SELECT camis, inspection_date,
        lead(inspection_date) OVER by_date AS next_date,
        lead(inspection_failed) OVER by_date AS next_fails
    FROM visits WINDOW by_date AS (PARTITION BY camis ORDER BY inspection_date)
),
cited AS (SELECT DISTINCT camis, inspection_date, violation_code FROM inspections)
SELECT cited.violation_code,
    count(*) AS cited_inspections,
    count(DISTINCT cited.camis) AS restaurants,
    count(next_date) AS followed_up,
    count(again.camis) AS cited_again,
    count(*) FILTER (next_fails = 1) AS next_failed,
    cited_again / nullif(followed_up, 0) AS repeat_rate,
    next_failed / nullif(followed_up, 0) AS next_fail_rate,
    next_fail_rate / nullif((SELECT avg(next_fails) FROM followed), 0) AS lift
FROM cited JOIN followed USING (camis, inspection_date)
LEFT JOIN cited again ON again.camis = cited.camis AND again.inspection_date = next_date
    AND again.violation_code = cited.violation_code
WHERE cited.violation_code IS NOT NULL GROUP BY cited.violation_code
"""
