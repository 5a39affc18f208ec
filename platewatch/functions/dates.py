"""Calendar features for date columns, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import dayofyear, expr, month, weekday, year

from platewatch import presets
from platewatch.functions.basic import flag
from platewatch.functions.sql import is_in, literals

# Ordered to match Spark's `month` (1-based) and `weekday` (0-based).
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_parts(date_col: str) -> dict[str, Column]:
    """Extract the year, month, weekday (Monday is 0) and day of year."""
    return {
        "inspection_year": year(date_col),
        "inspection_month": month(date_col),
        "inspection_day_of_week": weekday(date_col),
        "inspection_day_of_year": dayofyear(date_col),
    }


def cyclical_month(date_col: str) -> dict[str, Column]:
    """Encode the month as sine and cosine so that December is adjacent to January."""
    angle = f"2 * pi() * month({date_col}) / 12"
    return {"month_sin": expr(f"sin({angle})"), "month_cos": expr(f"cos({angle})")}


def season_flags(date_col: str) -> dict[str, Column]:
    """Return flags for the seasons in which failure rates differ."""
    return {
        name: flag(is_in(f"month({date_col})", months))
        for name, months in presets.SEASON_FLAGS.items()
    }


def weekday_flags(date_col: str) -> dict[str, Column]:
    """Return flags for the weekend and its adjacent weekdays."""
    return {
        name: flag(is_in(f"weekday({date_col})", days))
        for name, days in presets.WEEKDAY_FLAGS.items()
    }


def monthly_risk(
    date_col: str, priors: Sequence[float] = presets.MONTH_PRIORS
) -> Column:
    """Return the prior failure rate for the date's month."""
    return expr(f"element_at(array({literals(priors)}), month({date_col}))")


def year_trend(
    date_col: str, year_range: tuple[int, int] = presets.TREND_YEARS
) -> Column:
    """Min-max scale the year over `year_range`, clamping the result to [0, 1]."""
    min_year, max_year = year_range
    scaled = f"(year({date_col}) - {min_year}) / {max_year - min_year}"
    return expr(
        f"CASE WHEN {scaled} < 0 THEN 0D WHEN {scaled} > 1 THEN 1D ELSE {scaled} END"
    )


def year_month(date_col: str) -> Column:
    """Format a date as `yyyy-MM`."""
    return expr(f"substring_index(string({date_col}), '-', 2)")
