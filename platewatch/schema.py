"""Column names and types for inspection records, model features and stored tables."""

from collections.abc import Mapping

LABEL = "inspection_failed"
SCORE_LABEL = "score_failed"

# A record is one violation found at an inspection. The last seven fields are optional.
RECORD_TYPES = {
    "camis": "bigint",
    "dba": "string",
    "boro": "string",
    "building": "string",
    "street": "string",
    "zipcode": "string",
    "phone": "string",
    "cuisine_description": "string",
    "inspection_date": "date",
    "action": "string",
    "violation_code": "string",
    "violation_description": "string",
    "critical_flag": "string",
    "score": "double",
    "grade": "string",
    "grade_date": "date",
    "record_date": "date",
    "inspection_type": "string",
    "latitude": "double",
    "longitude": "double",
    "community_board": "string",
    "council_district": "string",
    "census_tract": "string",
    "bin": "string",
    "bbl": "string",
    "nta": "string",
    "location": "string",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
OPTIONAL_FIELDS = RECORD_FIELDS[-7:]
# Column listing the fields missing from a raw row's source file, added when file layouts differ.
ABSENT_FIELDS = "absent_fields"

# Classifier input features, in model matrix column order.
MODEL_FEATURES = (
    "prev_inspection_count",
    "historical_fail_rate",
    "historical_avg_score",
    "historical_max_score",
    "score_trend",
    "prev_score",
    "prev_failed",
    "historical_critical_count",
    "consecutive_fails",
    "consecutive_passes",
    "inspection_month",
    "inspection_day_of_week",
    "inspection_day_of_year",
    "month_sin",
    "month_cos",
    "is_summer",
    "is_peak_summer",
    "is_winter",
    "is_january",
    "is_spring",
    "monthly_risk_score",
    "days_since_last_inspection",
    "inspection_overdue",
    "is_weekend",
    "is_monday",
    "is_friday",
    "restaurant_age_days",
    "year_normalized",
    "borough_risk_score",
    "is_manhattan",
    "zipcode_risk_score",
    "nta_risk_score",
    "community_board_risk_score",
    "cuisine_risk_score",
    "is_high_risk_cuisine",
    "is_low_risk_cuisine",
    "is_initial_inspection",
    "is_reinspection",
    "is_complaint_inspection",
    "inspection_number_this_year",
    "violation_count_this_inspection",
    "any_pest_violation",
    "any_temp_violation",
    "any_high_risk_violation",
    "critical_count_this_inspection",
)

# Features derived from the inspection's findings, and so unavailable before it takes place.
VIOLATION_FEATURE_COLUMNS = (
    "violation_count_this_inspection",
    "any_pest_violation",
    "any_temp_violation",
    "any_high_risk_violation",
    "critical_count_this_inspection",
)

# Documented features expected in a feature table, by group.
FEATURE_CATALOGUE = {
    "historical": (
        "prev_inspection_count",
        "historical_fail_rate",
        "historical_avg_score",
        "historical_max_score",
        "prev_score",
        "prev_failed",
        "historical_critical_count",
        "consecutive_fails",
        "consecutive_passes",
        "score_trend",
    ),
    "temporal": (
        "inspection_month",
        "inspection_day_of_week",
        "month_sin",
        "month_cos",
        "is_summer",
        "is_winter",
        "days_since_last_inspection",
        "inspection_overdue",
        "is_monday",
        "is_friday",
        "restaurant_age_days",
    ),
    "geographic": (
        "borough_risk_score",
        "zipcode_risk_score",
        "boro_manhattan",
        "boro_brooklyn",
        "boro_queens",
        "boro_bronx",
        "boro_staten_island",
    ),
    "cuisine": ("cuisine_risk_score", "cuisine_category"),
    "inspection_pattern": (
        "is_initial_inspection",
        "is_reinspection",
        "is_complaint_inspection",
        "inspection_number_this_year",
    ),
    "violation": ("violation_count_this_inspection", "any_high_risk_violation"),
}


def column_name(header: str) -> str:
    """Normalize a header such as `INSPECTION DATE` to a snake_case column name."""
    return header.lower().replace(" ", "_")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Render a mapping of column names to types as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


RECORD_SCHEMA = to_ddl(RECORD_TYPES)
RAW_RECORD_SCHEMA = to_ddl(dict.fromkeys(RECORD_FIELDS, "string"))

TABLE_SCHEMAS = {
    "inspections": f"row_id bigint, {RECORD_SCHEMA}",
    "inspection_updates": (
        f"update_id bigint, pulled_at timestamp_ntz, row_id bigint, {RECORD_SCHEMA}"
    ),
    "export_rows": f"row_id bigint, {RAW_RECORD_SCHEMA}",
    "export_files": "file_id bigint, csv_text string",
    "api_records": "record_id bigint, fetched_at timestamp_ntz, payload string",
    "scored_cases": (
        "case_id bigint, model_name string, true_label int, probability double, "
        "inspection_date date, boro string"
    ),
    "id_lookups": "lookup_id bigint, typed_id string",
    "name_searches": "search_id bigint, term string",
    "saved_models": (
        "model_id bigint, model_name string, model_version string, file_name string, "
        "modified_at timestamp_ntz, intercept double"
    ),
    "model_weights": (
        "model_id bigint, feature string, feature_mean double, feature_scale double, weight double"
    ),
    "model_nodes": (
        "model_id bigint, tree_no bigint, node_no bigint, feature string, threshold double, "
        "left_no bigint, right_no bigint, leaf_value double, cover bigint"
    ),
}
