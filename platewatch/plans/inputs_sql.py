"""Shared fragments of the DuckDB reference SQL used to verify the Spark queries.

The statements hard-code their thresholds instead of importing them, and use the simplest SQL that
produces the result, to avoid sharing bugs with the Spark implementation.
"""

LABELLED_CTE = """labelled AS (
    SELECT *,
        coalesce(score >= 14 OR critical_flag = 'CRITICAL' OR grade IN ('C', 'Z', 'P'), false)::INT
            AS inspection_failed,
        coalesce(score >= 14, false)::INT AS score_failed,
        CASE WHEN score <= 13 THEN 'A' WHEN score <= 27 THEN 'B' WHEN score > 27 THEN 'C' END
            AS score_grade,
        CASE WHEN year(inspection_date) < 2024 THEN 'train' ELSE 'test' END AS data_split,
        CASE WHEN camis IS NULL THEN row_id END AS loner
    FROM inspections
)"""

VISITS_CTE = """visits AS (
    SELECT camis, inspection_date,
        max(inspection_failed) AS inspection_failed,
        max(score) AS score,
        count(*) AS row_count,
        count(violation_code) AS coded_rows,
        count(*) FILTER (critical_flag = 'CRITICAL') AS critical_rows,
        count(*) FILTER (regexp_matches(inspection_type, '(?i)re-?inspection')) > 0 AS is_repeat
    FROM labelled WHERE camis IS NOT NULL GROUP BY ALL
)"""

TIMELINE_WINDOW = "PARTITION BY camis, loner ORDER BY inspection_date, row_id"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
IS_LATEST = "row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC, row_id DESC) = 1"

BOROUGH_PRIOR = """CASE upper(boro)
    WHEN 'STATEN ISLAND' THEN 0.606 WHEN 'QUEENS' THEN 0.604 WHEN 'BRONX' THEN 0.602
    WHEN 'BROOKLYN' THEN 0.590 WHEN 'MANHATTAN' THEN 0.537 ELSE 0.575
END::DOUBLE"""

ADVICE = ("Immediate attention recommended", "Monitor closely", "Normal risk profile")


def risk_level_case_sql(
    risk: str, high: str = "HIGH", medium: str = "MEDIUM", low: str = "LOW"
) -> str:
    """Build SQL that maps a rate or probability to one of three risk level labels."""
    return f"if({risk} >= 0.7, '{high}', if({risk} >= 0.4, '{medium}', '{low}'))"


def roc_auc_sql(table: str, group_keys: str) -> str:
    """Build SQL that computes `roc_auc` per group using the rank-sum formula."""
    return f"""(
        SELECT {group_keys},
            (sum(mid_rank * true_label) - sum(true_label) * (sum(true_label) + 1) / 2)
                / nullif(sum(true_label) * sum(1 - true_label), 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
                + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS mid_rank
            FROM {table}
        ) GROUP BY ALL
    )"""
