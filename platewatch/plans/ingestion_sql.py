"""DuckDB reference SQL for the queries in `ingestion`."""

from platewatch.schema import RECORD_FIELDS

_FIELDS = ", ".join(RECORD_FIELDS)
_TEXT_FIELDS = ("dba", "boro", "cuisine_description", "grade", "critical_flag")
_IN_A_BOROUGH = "boro IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')"
_IS_PAST = "inspection_date <= DATE '2025-12-12'"


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')"


def upper(text: str) -> str:
    # DuckDB's case mapping is one-to-one, but full Unicode mapping uppercases the sharp s to "SS".
    return f"upper(replace({text}, 'ß', 'SS'))"


def _parse_date_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({trim_sql(text)}, '\d\d?/\d\d?/\d{{4}}')
            THEN try_strptime({trim_sql(text)}, '%m/%d/%Y')
        WHEN regexp_full_match({trim_sql(text)}, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d.*)?')
            THEN try_strptime({trim_sql(text)}[:10], '%Y-%m-%d')
    END::DATE"""


def _number(text: str) -> str:
    cast_expr = f"try_cast({trim_sql(text)} AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN {_number(text)} % 1 = 0 THEN try_cast({trim_sql(text)} AS BIGINT) END"


def _normalize_text_sql(text: str) -> str:
    return f"nullif(nullif(nullif({upper(trim_sql(text))}, 'NAN'), 'NONE'), '')"


_TYPED = {
    "camis": _parse_integer_sql("camis"),
    **{name: _number(name) for name in ("score", "latitude", "longitude")},
    **{
        name: _parse_date_sql(name)
        for name in ("inspection_date", "grade_date", "record_date")
    },
}
_CLEANED = {
    **_TYPED,
    **{name: _normalize_text_sql(name) for name in _TEXT_FIELDS},
    "zipcode": "CASE WHEN zipcode[:5] NOT IN ('NAN', 'NONE', 'nan') THEN zipcode[:5] END",
}


def _replace_columns_sql(column_exprs: dict[str, str]) -> str:
    return f"* REPLACE ({', '.join(f'{expr} AS {name}' for name, expr in column_exprs.items())})"


def cleaned(deduplicated_sql: str, has_borough: str = "true") -> str:
    """Build SQL that cleans the columns of deduplicated raw rows and drops invalid rows."""
    typed_sql = f"SELECT {_replace_columns_sql(_CLEANED)} FROM ({deduplicated_sql})"
    return f"SELECT * FROM ({typed_sql}) WHERE {_IS_PAST} AND ({_IN_A_BOROUGH} OR NOT {has_borough})"


_RAW = "(SELECT row_id, nullif(COLUMNS(* EXCLUDE row_id), '') FROM export_rows)"
_DISTINCT_RAW = f"SELECT min(row_id) AS row_id, {_FIELDS} FROM {_RAW} GROUP BY ALL"
_PAYLOAD_FIELDS = ", ".join(
    f"nullif(record ->> '{name}', '') AS {name}" for name in RECORD_FIELDS
)

CLEAN_EXPORT_ROWS = cleaned(_DISTINCT_RAW)

INGEST_API_RECORDS = cleaned(f"""
    SELECT min(record_id) AS record_id, {_PAYLOAD_FIELDS}
    FROM (SELECT record_id, try_cast(payload AS JSON) AS record FROM api_records)
    WHERE json_type(record) = 'OBJECT' GROUP BY ALL
""")

CLEANING_FUNNEL = f"""
WITH typed AS (SELECT {_replace_columns_sql(_CLEANED)} FROM ({_DISTINCT_RAW})),
steps (step_no, step_name, rows_after) AS (
    SELECT 0, 'raw', count(*) FROM export_rows
    UNION ALL SELECT 1, 'duplicate', count(*) FROM typed
    UNION ALL SELECT 2, 'missing_date', count(inspection_date) FROM typed
    UNION ALL SELECT 3, 'future_date', count(*) FROM typed WHERE {_IS_PAST}
    UNION ALL SELECT 4, 'invalid_borough', count(*) FROM typed WHERE {_IS_PAST} AND {_IN_A_BOROUGH}
)
SELECT step_no, step_name,
    lag(rows_after) OVER (ORDER BY step_no) AS rows_before,
    rows_before - rows_after AS rows_removed,
    rows_after,
    100 * rows_after / nullif(max(rows_after) OVER (), 0) AS kept_percent
FROM steps QUALIFY step_no > 0
"""

UNREADABLE_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS raw_value,
        count(*) AS row_count, min(row_id) AS first_row_id
    FROM export_rows WHERE {name} != '' AND ({expr}) IS NULL GROUP BY {name}
    """ for name, expr in _TYPED.items())

MISSING_PROFILE = f"""
SELECT column_name, missing_count,
    round_even(1000 * missing_count / (SELECT count(*) FROM export_rows), 0) / 10
        AS missing_percent,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS place
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE row_id)) FROM {_RAW})
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
) WHERE missing_count > 0
"""

AUDIT_RESTAURANT_IDS = f"""
SELECT camis_text,
    regexp_full_match({trim_sql("camis_text")}, '[+]?0*[1-9][0-9]{{7}}') AS is_valid,
    count(*) AS row_count,
    min(row_id) AS first_row_id
FROM (SELECT row_id, coalesce(camis, '') AS camis_text FROM export_rows) GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
WITH typed AS (SELECT {_replace_columns_sql(_TYPED)} FROM {_RAW}),
items AS (
    UNPIVOT (
        SELECT *,
            strftime(inspection_date, '%Y-%m') AS month, strftime(inspection_date, '%m') AS season
        FROM typed
    ) ON boro, grade, critical_flag, cuisine_description, violation_code, month, season
    INTO NAME section VALUE item
)
SELECT section, item,
    count(*) AS row_count,
    count(DISTINCT camis) AS restaurants,
    avg(score) AS avg_score,
    count(*) FILTER (score >= 14) / count(*) AS fail_rate
FROM items GROUP BY section, item
QUALIFY CASE section
    WHEN 'violation_code'
        THEN row_number() OVER (PARTITION BY section ORDER BY row_count DESC, item) <= 20
    WHEN 'month' THEN row_number() OVER (PARTITION BY section ORDER BY item DESC) <= 36
    ELSE true
END
"""

VALIDATE_DATASET = """
WITH checks (check_name, observed, threshold, at_least) AS (
    SELECT 'required_columns', 4 - count(*), 0, false FROM (DESCRIBE inspections)
    WHERE column_name IN ('camis', 'inspection_date', 'boro', 'cuisine_description')
    UNION ALL SELECT 'row_count', count(*), 1000, true FROM inspections
    UNION ALL SELECT 'date_span_days', max(inspection_date) - min(inspection_date), 365, true
    FROM inspections
    UNION ALL SELECT 'missing_score_share', avg((score IS NULL)::INT), 0.5::DOUBLE, false
    FROM inspections
)
SELECT *, bool_and(passed) OVER () AS dataset_valid
FROM (
    SELECT check_name, observed, threshold,
        observed IS NULL OR if(at_least, observed >= threshold, observed <= threshold) AS passed
    FROM checks
)
"""

DATASET_SUMMARY = f"""
SELECT count(*) AS total_rows,
    (SELECT count(*) - 1 FROM (DESCRIBE inspections))::INT AS total_columns,
    count(DISTINCT camis) AS unique_restaurants,
    min(inspection_date) AS first_date,
    max(inspection_date) AS last_date,
    {" + ".join(f"count(*) - count({name})" for name in RECORD_FIELDS)} AS missing_cells
FROM inspections
"""

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS place
FROM (UNPIVOT inspections ON boro, cuisine_description INTO NAME column_name VALUE category)
GROUP BY column_name, category
QUALIFY column_name = 'boro' OR place <= 10
"""

EXPORT_RESTAURANT_TIMELINES = f"""
SELECT row_id,
    row_number() OVER (ORDER BY camis NULLS LAST, inspection_date, row_id) - 1 AS timeline_position,
    {", ".join(f"CASE WHEN {name}::TEXT != '' THEN {name} END AS {name}" for name in RECORD_FIELDS)}
FROM inspections
"""

STORE_RECORDS_BY_YEAR = (
    "SELECT *, year(inspection_date)::INT AS inspection_year FROM inspections"
)
