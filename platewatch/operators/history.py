"""Window features computed over each restaurant's inspection history.

A restaurant's timeline is its rows ordered by `inspection_date`, then `row_id`. A row with a
null `camis` forms its own timeline. Any combination of the feature groups below requires one
shuffle, and a feature is skipped if its input column is missing.
"""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from platewatch import presets
from platewatch.functions.basic import flag
from platewatch.functions.categories import violation_flags
from platewatch.functions.outcomes import IS_CRITICAL
from platewatch.functions.sql import literal
from platewatch.operators.as_of import scan_as_of
from platewatch.operators.ordered import (
    PrecedingAggregate,
    WindowMeasure,
    RowIndex,
    Lag,
    Streak,
    GroupTotal,
    scan,
)
from platewatch.schema import LABEL
from platewatch.sources.scratch import materialize

# Year is the first sort key so that the yearly and daily windows reuse the timeline's sort.
_YEAR_ORDER = ("_year",)
_INSPECTION_ORDER = (*_YEAR_ORDER, "inspection_date")
_TIMELINE_ORDER = (*_INSPECTION_ORDER, "row_id")

# Partitioning and ordering columns of a timeline.
TIMELINE_COLUMNS = ("row_id", "camis", "inspection_date")

# Global sort order: by restaurant and date, with null restaurant IDs last.
TABLE_ORDER = ("camis_unknown", "camis", "inspection_date", "row_id")

_GAP_COLUMN = "days_since_last_inspection"
_MEAN_IMPUTED_COLUMNS = ("historical_fail_rate", "historical_avg_score")
# Feature columns used by `compute_imputation_values`.
IMPUTED_COLUMNS = (_GAP_COLUMN, *_MEAN_IMPUTED_COLUMNS)
_ZERO_FILLED_COLUMNS = (
    "historical_max_score",
    "score_trend",
    "prev_score",
    "prev_failed",
    "historical_critical_count",
)


class TimelineFeatures(NamedTuple):
    """Window measures and SQL formulas derived from them. Measures prefixed with `_` are dropped."""

    measures: dict[str, WindowMeasure]
    formulas: dict[str, str]


FeatureGroup = Callable[[Collection[str], str], TimelineFeatures]


def track_record(columns: Collection[str], label: str) -> TimelineFeatures:
    """Define failure, score and critical violation features over the preceding rows."""
    measures = {
        "prev_inspection_count": RowIndex(),
        "prev_failed": Lag(label),
        "_failures": PrecedingAggregate("sum", label),
    }
    formulas = {"historical_fail_rate": "try_divide(_failures, prev_inspection_count)"}
    if "score" in columns:
        measures |= {
            "historical_max_score": PrecedingAggregate("max", "score"),
            "prev_score": Lag("score"),
            "_score_before_prev": Lag("score", back=2),
            "_points": PrecedingAggregate("sum", "score"),
            "_scored_rows": PrecedingAggregate("sum", "int(score IS NOT NULL)"),
        }
        formulas |= {
            "historical_avg_score": "try_divide(_points, _scored_rows)",
            "score_trend": "prev_score - _score_before_prev",
        }
    if "critical_flag" in columns:
        measures["historical_critical_count"] = PrecedingAggregate(
            "sum", f"if({IS_CRITICAL}, 1, 0)"
        )
    return TimelineFeatures(measures, formulas)


def past_risk(columns: Collection[str], label: str) -> TimelineFeatures:
    """Define the subset of `track_record` used to rate restaurants on the dashboard."""
    measures, formulas = track_record(columns, label)
    required_measures = ("prev_inspection_count", "_failures", "prev_score")
    return TimelineFeatures(
        {name: measures[name] for name in required_measures if name in measures},
        {"historical_fail_rate": formulas["historical_fail_rate"]},
    )


def streaks(columns: Collection[str], label: str) -> TimelineFeatures:
    """Define counts of consecutive failures and passes ending at the previous row."""
    measures = {
        "consecutive_fails": Streak(f"{label} = 1"),
        "consecutive_passes": Streak(f"{label} = 0"),
    }
    return TimelineFeatures(measures, {})


def cadence(columns: Collection[str], label: str) -> TimelineFeatures:
    """Define the days since the previous and first rows, and the row number within the year."""
    measures = {
        "_previous_date": Lag("inspection_date"),
        "_first_date": PrecedingAggregate("min", "inspection_date"),
        "inspection_number_this_year": GroupTotal("1", _YEAR_ORDER, so_far=True),
    }
    formulas = {
        "days_since_last_inspection": "bigint(datediff(inspection_date, _previous_date))",
        "restaurant_age_days": "bigint(coalesce(datediff(inspection_date, _first_date), 0))",
    }
    return TimelineFeatures(measures, formulas)


def findings(columns: Collection[str], label: str) -> TimelineFeatures:
    """Define per-inspection aggregates of the flags from `add_violation_flags`."""
    if "violation_code" not in columns:
        return TimelineFeatures({}, {})
    measures = {"violation_count_this_inspection": GroupTotal("1", _INSPECTION_ORDER)}
    formulas = {}
    for category in ("pest", "temp", "high_risk"):
        measures[f"_{category}_rows"] = GroupTotal(
            f"has_{category}_violation", _INSPECTION_ORDER
        )
        formulas[f"any_{category}_violation"] = f"int(_{category}_rows > 0)"
    if "is_critical" in columns:
        measures["critical_count_this_inspection"] = GroupTotal(
            "is_critical", _INSPECTION_ORDER
        )
    return TimelineFeatures(measures, formulas)


def add_timeline_features(
    df: DataFrame,
    *groups: FeatureGroup,
    label: str = LABEL,
    as_of_arrival: bool = False,
) -> DataFrame:
    """Add feature groups to labelled rows. Features that lack the required history are null.

    With `as_of_arrival`, `df` must contain the row versions expected by `as_of.scan_as_of`.
    """
    measures, formulas = {}, {}
    for group in groups:
        features = group(df.columns, label)
        measures |= features.measures
        formulas |= features.formulas
    keyed_df = df.selectExpr(
        "*",
        "if(camis IS NULL, row_id, NULL) AS _loner",
        "year(inspection_date) AS _year",
    )
    scan_fn = scan_as_of if as_of_arrival else scan
    return (
        scan_fn(keyed_df, ["camis", "_loner"], _TIMELINE_ORDER, measures)
        .withColumns({name: expr(formula) for name, formula in formulas.items()})
        .drop("_loner", "_year", *(name for name in measures if name.startswith("_")))
    )


def compute_imputation_values(df: DataFrame) -> dict[str, float | None]:
    """Compute the mean historical failure rate and score, and the exact median gap in days."""
    mean_columns = [name for name in _MEAN_IMPUTED_COLUMNS if name in df.columns]
    if _GAP_COLUMN not in df.columns:
        return (
            df.selectExpr(*(f"avg({name}) AS {name}" for name in mean_columns))
            .first()
            .asDict()
        )
    # Gaps are whole days, so their frequency table stays small regardless of the row count.
    by_gap_df = df.groupBy(_GAP_COLUMN).agg(
        expr("count(*) AS frequency"),
        *(
            expr(f"struct(sum({name}) AS sum, count({name}) AS n) AS {name}")
            for name in mean_columns
        ),
    )
    stats_df = by_gap_df.selectExpr(
        f"percentile({_GAP_COLUMN}, 0.5, frequency) AS {_GAP_COLUMN}",
        *(
            f"try_divide(sum({name}.sum), sum({name}.n)) AS {name}"
            for name in mean_columns
        ),
    )
    return stats_df.first().asDict()


def impute_missing_history(
    df: DataFrame, fill_values: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Impute null history features with `fill_values` or 0, and flag overdue inspections.

    `fill_values` is the output of `compute_imputation_values`; by default it is computed from `df`.
    """
    fill_exprs = dict.fromkeys(_ZERO_FILLED_COLUMNS, "0")
    for name, value in (fill_values or compute_imputation_values(df)).items():
        fill_exprs[name] = f"double({literal(value)})"
    imputed_columns = {
        name: expr(f"coalesce({name}, {fill_expr})")
        for name, fill_expr in fill_exprs.items()
        if name in df.columns
    }
    if _GAP_COLUMN in imputed_columns:
        is_overdue = f"coalesce({_GAP_COLUMN}, {fill_exprs[_GAP_COLUMN]}) > {presets.OVERDUE_DAYS}"
        imputed_columns["inspection_overdue"] = flag(is_overdue)
    return df.withColumns(imputed_columns)


def add_violation_flags(df: DataFrame) -> DataFrame:
    """Add row-level flags for pest, temperature, high-risk and critical violations."""
    flags = violation_flags("violation_code") if "violation_code" in df.columns else {}
    if "critical_flag" in df.columns:
        flags["is_critical"] = flag(
            f"upper(critical_flag) = {literal(presets.CRITICAL_FLAG)}"
        )
    return df.withColumns(flags)


def add_history_features(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the restaurant's historical failure rate, scores and critical violations, imputing nulls.

    The timeline is materialized to compute the imputation values, so pass only required columns.
    """
    return impute_missing_history(
        materialize(add_timeline_features(df, track_record, label=label), "history")
    )


def add_historical_risk(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Like `add_history_features`, but limited to the dashboard's failure rate and previous score."""
    return impute_missing_history(
        materialize(add_timeline_features(df, past_risk, label=label), "history")
    )


def add_streaks(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the restaurant's count of consecutive failures or passes immediately before each row."""
    return add_timeline_features(df, streaks, label=label)


def add_cadence_features(df: DataFrame) -> DataFrame:
    """Add days since the previous row, the overdue flag, restaurant age and yearly row number."""
    return impute_missing_history(
        materialize(add_timeline_features(df, cadence), "cadence")
    )


def add_violation_features(df: DataFrame) -> DataFrame:
    """Add row-level violation flags and per-inspection totals."""
    return add_timeline_features(add_violation_flags(df), findings)


def add_table_sort_key(df: DataFrame) -> DataFrame:
    """Add the `camis_unknown` sort key required by `TABLE_ORDER`."""
    return df.withColumn("camis_unknown", isnull("camis"))


def add_default_risk(df: DataFrame, risk_column: str) -> DataFrame:
    """Add `risk_column` with a default failure rate if the column is missing."""
    return (
        df
        if risk_column in df.columns
        else df.withColumn(risk_column, lit(presets.ASSUMED_FAIL_RATE))
    )
