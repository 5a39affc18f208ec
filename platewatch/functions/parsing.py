"""Strict parsers for dirty string columns. Invalid values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from platewatch import presets
from platewatch.functions.sql import is_in, literal

# Every character with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,4})?"
_MONTH_FIRST_DATE = r"\d{1,2}/\d{1,2}/(?!0000)\d{4}"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"


def stripped(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _extract_full_match(text: str, pattern: str, suffix: str = "") -> str:
    """Build SQL that extracts `pattern` if the trimmed text fully matches, else an empty string."""
    anchored_pattern = (
        rf"\A\p{{IsWhite_Space}}*({pattern}){suffix}\p{{IsWhite_Space}}*\z"
    )
    return f"regexp_extract({text}, {literal(anchored_pattern)}, 1)"


def parse_date(text: str) -> Column:
    """Parse `M/d/yyyy` or ISO `yyyy-MM-dd`, dropping any ISO time. Invalid dates become null."""
    month_first = f"try_to_date(nullif({_extract_full_match(text, _MONTH_FIRST_DATE)}, ''), 'M/d/yyyy')"
    iso = f"try_cast(nullif({_extract_full_match(text, _ISO_DATE, _ISO_TIME)}, '') AS date)"
    return expr(f"if(contains({text}, '/'), {month_first}, {iso})")


def parse_number(text: str) -> Column:
    """Parse a finite double. `NaN`, `Infinity` and Java literals such as `12d` become null."""
    number = f"try_cast({_extract_full_match(text, _NUMBER)} AS double)"
    return expr(f"nullif(nullif({number}, double('Infinity')), double('-Infinity'))")


def parse_whole_number(text: str) -> Column:
    """Parse a whole number, such as `41` or `41.0`, as a bigint without losing precision."""
    number = f"try_cast({_extract_full_match(text, _NUMBER)} AS decimal(38, 19))"
    return expr(f"if({number} = floor({number}), try_cast({number} AS bigint), NULL)")


def is_integer(text: str) -> Column:
    """Check whether the text is an optionally signed integer of any length."""
    return expr(f"{_extract_full_match(text, _INTEGER)} != ''")


def parse_integer(text: str) -> Column:
    """Parse an optionally signed integer. Decimals and values that overflow bigint become null."""
    return expr(f"try_cast({_extract_full_match(text, _INTEGER)} AS bigint)")


def standard_text(text: str) -> Column:
    """Trim and uppercase the text, converting missing-value tokens to null."""
    value = f"upper({stripped(text)})"
    for token in presets.TEXT_NULL_TOKENS:
        value = f"nullif({value}, {literal(token)})"
    return expr(value)


def short_zipcode(text: str) -> Column:
    """Truncate a ZIP code to five characters, converting missing-value tokens to null."""
    value = f"left({text}, 5)"
    return expr(f"if({is_in(value, presets.ZIPCODE_NULL_TOKENS)}, NULL, {value})")
