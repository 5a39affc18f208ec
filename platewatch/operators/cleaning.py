"""Clean raw string data into typed records. A step is skipped if its column is missing."""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platewatch import presets
from platewatch.functions import parsing
from platewatch.functions.basic import row_hash
from platewatch.functions.sql import is_in, literal, quoted
from platewatch.operators.ordered import GroupTotal, scan
from platewatch.schema import ABSENT_FIELDS, column_name
from platewatch.sources.scratch import materialize

ColumnParser = Callable[[str], Column]

DATE_PARSERS = dict.fromkeys(
    ("inspection_date", "grade_date", "record_date"), parsing.parse_date
)
NUMBER_PARSERS = {
    "camis": parsing.parse_whole_number,
    **dict.fromkeys(("score", "latitude", "longitude"), parsing.parse_number),
}
TEXT_PARSERS = dict.fromkeys(
    ("dba", "boro", "cuisine_description", "grade", "critical_flag"),
    parsing.standard_text,
)

# Row-filtering rules, in the order they are applied.
CLEANING_RULES = ("duplicate", "missing_date", "future_date", "invalid_borough")


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Convert headers such as `INSPECTION DATE` to normalized column names."""
    return rows.toDF(*map(column_name, rows.columns))


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    column_types = {quoted(name): dtype for name, dtype in rows.dtypes}
    return rows.selectExpr(
        *(
            (
                f"if({column} = '', NULL, {column}) AS {column}"
                if dtype == "string"
                else column
            )
            for column, dtype in column_types.items()
        )
    )


def drop_exact_duplicates(rows: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Deduplicate on all columns except the ID, keeping the row with the lowest ID."""
    return _count_duplicates(rows, id_column).drop("_copies")


def coerce_dates(rows: DataFrame) -> DataFrame:
    """Parse the date columns; unparseable values become null."""
    return _parse_columns(rows, DATE_PARSERS)


def coerce_numbers(rows: DataFrame) -> DataFrame:
    """Parse the restaurant ID, score and coordinates; unparseable values become null."""
    return _parse_columns(rows, NUMBER_PARSERS)


def standardize_text(rows: DataFrame) -> DataFrame:
    """Trim and uppercase the columns that reports group by."""
    return _parse_columns(rows, TEXT_PARSERS)


def clean_zipcode(rows: DataFrame) -> DataFrame:
    """Truncate zip codes to five characters."""
    return _parse_columns(rows, {"zipcode": parsing.short_zipcode})


def clean_values(rows: DataFrame) -> DataFrame:
    """Apply all value-level cleaning steps without dropping rows. Supports batch and streaming."""
    return clean_zipcode(standardize_text(coerce_numbers(coerce_dates(rows))))


def drop_invalid_rows(
    rows: DataFrame,
    as_of: date | None = None,
    boroughs: Iterable[str] = presets.BOROUGHS,
) -> DataFrame:
    """Drop parsed rows with no date, a date after `as_of` (default today) or an invalid borough."""
    return rows.filter(
        " AND ".join(_keep_conditions(rows.columns, as_of, boroughs).values())
    )


def clean(
    raw_df: DataFrame,
    as_of: date | None = None,
    id_column: str = "row_id",
    funnel: Observation | None = None,
) -> DataFrame:
    """Deduplicate, parse and standardize values, and drop invalid rows.

    Deduplication compares raw values, so rows that differ only in case or whitespace are both kept.
    `funnel` collects `raw_rows` and the row count after each rule, without an extra pass.
    """
    parsed_df = clean_values(
        _count_duplicates(empty_to_null(normalize_columns(raw_df)), id_column)
    )
    if funnel is not None:
        parsed_df = parsed_df.observe(
            funnel, *_remaining_row_counts(parsed_df.columns, as_of)
        )
    return drop_invalid_rows(parsed_df, as_of).drop("_copies", ABSENT_FIELDS)


def with_row_ids(records: DataFrame) -> DataFrame:
    """Ensure cleaned records have a unique `row_id`, the tiebreaker for timeline ordering.

    Uses `record_id` if present. Otherwise rows are numbered in row hash order, so the IDs are
    deterministic regardless of how the records are stored.
    """
    if "row_id" in records.columns:
        return records
    if "record_id" in records.columns:
        return records.withColumnRenamed("record_id", "row_id")
    distinct_df = _count_duplicates(records, "row_id").withColumn(
        "_cells", row_hash(records.columns)
    )
    cumulative_df = scan(
        materialize(distinct_df, "distinct"),
        [],
        ["_cells"],
        {"_last": GroupTotal("_copies", so_far=True)},
    )
    numbered_df = cumulative_df.selectExpr(
        "explode(sequence(_last - _copies + 1, _last)) AS row_id",
        *map(quoted, records.columns),
    )
    return materialize(numbered_df, "numbered")


def cleaning_funnel(
    raw_df: DataFrame, as_of: date | None = None, id_column: str = "row_id"
) -> DataFrame:
    """Return the number of rows removed and the percentage remaining for each cleaning rule."""
    normalized_df = empty_to_null(normalize_columns(raw_df)).drop(id_column)
    rule_columns = [
        name for name in ("inspection_date", "boro") if name in normalized_df.columns
    ]
    hashed_df = normalized_df.select(
        row_hash(normalized_df.columns).alias("_cells"), *rule_columns
    )
    parsed_df = clean_values(_count_duplicates(hashed_df, id_column))
    stack_args = ", ".join(
        f"{step_no}, '{rule}', {previous_step}, {rule}"
        for step_no, (previous_step, rule) in enumerate(
            pairwise(("raw_rows", *CLEANING_RULES)), 1
        )
    )
    stack_columns = "step_no, step_name, rows_before, rows_after"
    return (
        parsed_df.agg(*_remaining_row_counts(rule_columns, as_of))
        .selectExpr(
            "raw_rows",
            f"stack({len(CLEANING_RULES)}, {stack_args}) AS ({stack_columns})",
        )
        .selectExpr(
            "step_no",
            "step_name",
            "rows_before",
            "rows_before - rows_after AS rows_removed",
            "rows_after",
            "try_divide(100D * rows_after, raw_rows) AS kept_percent",
        )
    )


def _count_duplicates(rows: DataFrame, id_column: str) -> DataFrame:
    """Return distinct rows with a `_copies` count. Aggregates map-side before the shuffle."""
    group_columns = [quoted(name) for name in rows.columns if name != id_column]
    min_id_aggs = (
        [F.min(id_column).alias(id_column)] if id_column in rows.columns else []
    )
    distinct_df = rows.groupBy(*group_columns).agg(
        expr("count(*) AS _copies"), *min_id_aggs
    )
    return distinct_df.selectExpr(*map(quoted, rows.columns), "_copies")


def _parse_columns(rows: DataFrame, parsers: dict[str, ColumnParser]) -> DataFrame:
    applicable = {
        name: parse for name, parse in parsers.items() if name in rows.columns
    }
    return rows.withColumns(
        {name: parse(f"string({name})") for name, parse in applicable.items()}
    )


def _keep_conditions(
    columns: Collection[str],
    as_of: date | None,
    boroughs: Iterable[str] = presets.BOROUGHS,
) -> dict[str, str]:
    cutoff_date = literal(as_of) if as_of else "current_date()"
    rules = {
        "missing_date": ("inspection_date", "inspection_date IS NOT NULL"),
        "future_date": ("inspection_date", f"inspection_date <= {cutoff_date}"),
        "invalid_borough": ("boro", is_in("boro", boroughs)),
    }

    def skip_if_column_missing(column: str, condition: str) -> str:
        if column not in columns:
            return "true"
        is_absent = f"find_in_set('{column}', {ABSENT_FIELDS}) > 0"
        return (
            f"({condition} OR {is_absent})" if ABSENT_FIELDS in columns else condition
        )

    return {rule: skip_if_column_missing(*spec) for rule, spec in rules.items()}


def _remaining_row_counts(columns: Collection[str], as_of: date | None) -> list[Column]:
    """Build aggregates for `raw_rows` and the row count after each rule, aliased by rule name."""
    counts = [
        expr("coalesce(sum(_copies), 0) AS raw_rows"),
        expr("count(*) AS duplicate"),
    ]
    conditions = []
    for rule, condition in _keep_conditions(columns, as_of).items():
        conditions.append(condition)
        counts.append(expr(f"count(if({' AND '.join(conditions)}, 1, NULL)) AS {rule}"))
    return counts
