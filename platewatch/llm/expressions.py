"""Column expressions for text and arrays, evaluated entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    nvl,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

# A word is a run of non-whitespace characters. On the JVM, `\s` matches only ASCII whitespace.
WORD = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z. `lower` is much faster, but only equivalent for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def positions(count: Column) -> Column:
    """Return the integers in `[0, count)`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in log2(n) passes, doubling the stride on each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + nvl(get(sums, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        return aggregate(
            positions(ceil(log2(size(array))).cast("int")), array, scan_step
        )

    return let(numbers, scan)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by any `(start, end)` span. Spans must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["covered"]
