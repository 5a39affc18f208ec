"""DuckDB reference SQL for the queries in `features`.

`learned_from` is a SQL predicate selecting the rows used to compute rates, means and medians.
"""

from platewatch import presets
from platewatch.plans.inputs_sql import (
    BOROUGH_PRIOR,
    PRECEDING_ROWS_FRAME,
    LABELLED_CTE,
    TIMELINE_WINDOW,
    VISITS_CTE,
)
from platewatch.schema import FEATURE_CATALOGUE

FAILURE_LABELS = f"""
WITH {LABELLED_CTE} SELECT row_id, inspection_failed, score_failed, score_grade FROM labelled
"""


def _history_sql(learned_from: str) -> str:
    return f"""
    WITH {LABELLED_CTE},
    raw AS (
        SELECT *,
            count(*) OVER earlier AS earlier_rows,
            avg(inspection_failed) OVER earlier AS rate,
            avg(score) OVER earlier AS mean_score,
            max(score) OVER earlier AS worst_score,
            count(*) FILTER (critical_flag = 'CRITICAL') OVER earlier AS criticals,
            lag(score) OVER timeline AS one_back,
            lag(score, 2) OVER timeline AS two_back,
            lag(inspection_failed) OVER timeline AS last_failed
        FROM labelled
        WINDOW timeline AS ({TIMELINE_WINDOW}), earlier AS ({TIMELINE_WINDOW} {PRECEDING_ROWS_FRAME})
    )
    SELECT row_id,
        earlier_rows AS prev_inspection_count,
        coalesce(rate, (SELECT avg(rate) FROM raw WHERE {learned_from})) AS historical_fail_rate,
        coalesce(mean_score, (SELECT avg(mean_score) FROM raw WHERE {learned_from}))
            AS historical_avg_score,
        coalesce(worst_score, 0) AS historical_max_score,
        coalesce(one_back - two_back, 0) AS score_trend,
        coalesce(one_back, 0) AS prev_score,
        coalesce(last_failed, 0) AS prev_failed,
        criticals AS historical_critical_count
    FROM raw
    """


HISTORY_FEATURES = _history_sql("true")

OUTCOME_STREAKS = f"""
WITH {LABELLED_CTE},
runs AS (
    SELECT *, row_number() OVER ({TIMELINE_WINDOW}) - row_number() OVER (
        PARTITION BY camis, loner, inspection_failed ORDER BY inspection_date, row_id
    ) AS run
    FROM labelled
),
lengths AS (
    SELECT *, row_number() OVER (
        PARTITION BY camis, loner, inspection_failed, run ORDER BY inspection_date, row_id
    ) AS so_far
    FROM runs
)
SELECT row_id,
    lag(so_far * inspection_failed, 1, 0) OVER ({TIMELINE_WINDOW}) AS consecutive_fails,
    lag(so_far * (1 - inspection_failed), 1, 0) OVER ({TIMELINE_WINDOW}) AS consecutive_passes
FROM lengths
"""


def _cadence_sql(learned_from: str) -> str:
    return f"""
    WITH {LABELLED_CTE},
    gaps AS (
        SELECT *, inspection_date - lag(inspection_date) OVER ({TIMELINE_WINDOW}) AS gap FROM labelled
    ),
    filled AS (
        SELECT *, coalesce(gap, (SELECT median(gap) FROM gaps WHERE {learned_from})) AS wait
        FROM gaps
    )
    SELECT row_id,
        wait AS days_since_last_inspection,
        coalesce(wait > 365, false)::INT AS inspection_overdue,
        inspection_date - min(inspection_date) OVER (PARTITION BY camis, loner)
            AS restaurant_age_days,
        row_number() OVER (
            PARTITION BY camis, loner, year(inspection_date) ORDER BY inspection_date, row_id
        ) AS inspection_number_this_year
    FROM filled
    """


INSPECTION_CADENCE = _cadence_sql("true")

VIOLATION_FEATURES = f"""
WITH {LABELLED_CTE},
flagged AS (
    SELECT row_id, camis, loner, inspection_date,
        coalesce(upper(critical_flag) = 'CRITICAL', false)::INT AS is_critical,
        coalesce(violation_code IN ('04L', '04M', '04N', '08A'), false)::INT AS has_pest_violation,
        coalesce(violation_code IN ('02B', '02G'), false)::INT AS has_temp_violation,
        greatest(has_pest_violation, has_temp_violation, (violation_code IN ('04A', '04H'))::INT)
            AS has_high_risk_violation
    FROM labelled
)
SELECT * EXCLUDE (camis, loner, inspection_date),
    max(has_pest_violation) OVER visit AS any_pest_violation,
    max(has_temp_violation) OVER visit AS any_temp_violation,
    max(has_high_risk_violation) OVER visit AS any_high_risk_violation,
    count(*) OVER visit AS violation_count_this_inspection,
    sum(is_critical) OVER visit::BIGINT AS critical_count_this_inspection
FROM flagged WINDOW visit AS (PARTITION BY camis, loner, inspection_date)
"""

CALENDAR_FEATURES = """
SELECT row_id,
    year(inspection_date)::INT AS inspection_year,
    month(inspection_date)::INT AS inspection_month,
    (isodow(inspection_date) - 1)::INT AS inspection_day_of_week,
    dayofyear(inspection_date)::INT AS inspection_day_of_year,
    sin(pi() * inspection_month / 6) AS month_sin,
    cos(pi() * inspection_month / 6) AS month_cos,
    (inspection_month BETWEEN 6 AND 8)::INT AS is_summer,
    (inspection_month BETWEEN 6 AND 7)::INT AS is_peak_summer,
    (inspection_month % 12 <= 2)::INT AS is_winter,
    (inspection_month = 1)::INT AS is_january,
    (inspection_month BETWEEN 4 AND 5)::INT AS is_spring,
    (dayname(inspection_date) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
    (dayname(inspection_date) = 'Monday')::INT AS is_monday,
    (dayname(inspection_date) = 'Friday')::INT AS is_friday,
    [0.613, 0.576, 0.561, 0.534, 0.537, 0.625, 0.633, 0.573, 0.561, 0.563, 0.597, 0.547]
        [inspection_month]::DOUBLE AS monthly_risk_score,
    least(1, greatest(0, (inspection_year - 2022) / 3)) AS year_normalized
FROM inspections
"""

_CENTRES = ", ".join(
    str((name, *centre)) for name, centre in presets.BOROUGH_CENTRES.items()
)

BOROUGH_FEATURES = f"""
SELECT row_id,
    {BOROUGH_PRIOR} AS borough_risk_score,
    (upper(boro) = 'MANHATTAN')::INT AS is_manhattan,
    trim(upper(boro)) = 'BRONX' AS boro_bronx,
    trim(upper(boro)) = 'BROOKLYN' AS boro_brooklyn,
    trim(upper(boro)) = 'MANHATTAN' AS boro_manhattan,
    trim(upper(boro)) = 'QUEENS' AS boro_queens,
    trim(upper(boro)) = 'STATEN ISLAND' AS boro_staten_island,
    lat::DOUBLE AS centre_latitude,
    lon::DOUBLE AS centre_longitude
FROM inspections LEFT JOIN (VALUES {_CENTRES}) centres (name, lat, lon) ON upper(boro) = name
"""

_CATEGORY_RULES = " ".join(
    f"WHEN regexp_matches(upper(cuisine_description), '{'|'.join(keywords)}') THEN '{name}'"
    for name, keywords in presets.CUISINE_CATEGORIES.items()
)
_CATEGORY_FLAGS = ", ".join(
    f"cuisine_category = '{name}' AS cuisine_{name.lower()}"
    for name in sorted([*presets.CUISINE_CATEGORIES, "OTHER"])
)

CUISINE_CATEGORIES = f"""
SELECT row_id, CASE {_CATEGORY_RULES} ELSE 'OTHER' END AS cuisine_category, {_CATEGORY_FLAGS}
FROM inspections
"""

INSPECTION_TYPE_FLAGS = """
SELECT row_id,
    regexp_matches(kind, '(?i)initial|cycle')::INT AS is_initial_inspection,
    regexp_matches(kind, '(?i)re-?inspection')::INT AS is_reinspection,
    regexp_matches(kind, '(?i)complaint')::INT AS is_complaint_inspection
FROM (SELECT row_id, coalesce(inspection_type, '') AS kind FROM inspections)
"""


def _rate(category: str, min_rows: int, learned_from: str) -> str:
    window = f"FILTER ({learned_from}) OVER (PARTITION BY {category})"
    return f"if(count({category}) {window} >= {min_rows}, avg(inspection_failed) {window}, NULL)"


def _area_risk_sql(learned_from: str) -> str:
    return f"""
    WITH {LABELLED_CTE}
    SELECT row_id,
        coalesce({_rate("zipcode", 20, learned_from)}, {BOROUGH_PRIOR}) AS zipcode_risk_score,
        coalesce({_rate("nta", 20, learned_from)}, zipcode_risk_score) AS nta_risk_score,
        coalesce({_rate("community_board", 20, learned_from)}, 0.575) AS community_board_risk_score
    FROM labelled
    """


AREA_RISK_SCORES = _area_risk_sql("true")


def _cuisine_risk_sql(learned_from: str) -> str:
    priors = ", ".join(
        f"('{name}', {prior})" for name, prior in presets.CUISINE_PRIORS.items()
    )
    return f"""
    WITH {LABELLED_CTE}
    SELECT row_id,
        coalesce(
            prior::DOUBLE,
            {_rate("upper(cuisine_description)", 50, learned_from)},
            avg(inspection_failed) FILTER ({learned_from}) OVER ()
        ) AS cuisine_risk_score,
        coalesce(prior >= 0.685, false)::INT AS is_high_risk_cuisine,
        coalesce(prior <= 0.338, false)::INT AS is_low_risk_cuisine
    FROM labelled
    LEFT JOIN (VALUES {priors}) priors (name, prior) ON upper(cuisine_description) = name
    """


CUISINE_RISK_SCORES = _cuisine_risk_sql("true")

FIT_RISK_ENCODERS = f"""
WITH {LABELLED_CTE}
SELECT encoder, category, count(*) AS row_count, avg(inspection_failed) AS fail_rate
FROM (
    UNPIVOT (SELECT *, 'All' AS overall FROM labelled WHERE data_split = 'train')
    ON zipcode, nta, community_board, cuisine_description, overall INTO NAME encoder VALUE category
)
GROUP BY ALL
HAVING count(*) >= CASE encoder WHEN 'overall' THEN 1 WHEN 'cuisine_description' THEN 50 ELSE 20 END
"""

INSPECTION_ROLLUP = f"""
WITH {LABELLED_CTE}, {VISITS_CTE}
SELECT * EXCLUDE is_repeat,
    if(coded_rows = 0, 0, critical_rows / coded_rows) AS critical_ratio,
    if(coded_rows = 0, 0, score / coded_rows) AS points_per_violation
FROM visits
"""

INSPECTION_LEVEL_HISTORY = f"""
WITH {LABELLED_CTE}, {VISITS_CTE}
SELECT camis, inspection_date, inspection_failed,
    count(*) OVER earlier AS prev_inspection_count,
    avg(inspection_failed) OVER earlier AS historical_fail_rate,
    avg(score) OVER earlier AS historical_avg_score,
    max(score) OVER earlier AS historical_max_score,
    coalesce(sum(critical_rows) OVER earlier, 0)::BIGINT AS historical_critical_count,
    last_value(score) OVER earlier AS prev_score,
    inspection_date - max(inspection_date) OVER earlier AS days_since_last_inspection,
    coalesce(length(regexp_extract(string_agg(inspection_failed, '') OVER earlier, '1*$')), 0)
        AS consecutive_fails,
    coalesce(length(regexp_extract(string_agg(inspection_failed, '') OVER earlier, '0*$')), 0)
        AS consecutive_passes
FROM visits WINDOW earlier AS (PARTITION BY camis ORDER BY inspection_date {PRECEDING_ROWS_FRAME})
"""


def feature_table(learned_from: str = "true") -> str:
    """Build SQL that selects every record with its label and all features."""
    queries = (
        f"SELECT row_id, inspection_failed FROM ({FAILURE_LABELS})",
        _history_sql(learned_from),
        OUTCOME_STREAKS,
        _cadence_sql(learned_from),
        VIOLATION_FEATURES,
        CALENDAR_FEATURES,
        f"SELECT * EXCLUDE (centre_latitude, centre_longitude) FROM ({BOROUGH_FEATURES})",
        _area_risk_sql(learned_from),
        _cuisine_risk_sql(learned_from),
        CUISINE_CATEGORIES,
        INSPECTION_TYPE_FLAGS,
    )
    return "SELECT * FROM inspections " + " ".join(
        f"JOIN ({sql}) USING (row_id)" for sql in queries
    )


BUILD_FEATURE_TABLE = feature_table()

FEATURE_COVERAGE = f"WITH featured AS MATERIALIZED ({BUILD_FEATURE_TABLE}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, '{group}' AS feature_group, true AS is_present,
        count({name}) AS filled_rows, count(*) AS total_rows
    FROM featured
    """ for group, names in FEATURE_CATALOGUE.items() for name in names
)
