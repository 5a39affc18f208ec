"""Flags, literal lookups, bucketing, ratios and row hashes."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import expr

from platewatch.functions.sql import Value, literal, literals, quoted


def flag(condition: str) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return expr(f"if({condition}, 1, 0)")


def lookup(key: str, mapping: Mapping[Value, Value], default: Value = None) -> Column:
    """Look up `key` in a small literal map, falling back to `default`."""
    entries = literals(chain.from_iterable(mapping.items()))
    return expr(f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})")


def bucketize(value: str, lower_bounds: Mapping[str, float]) -> Column:
    """Return the first bucket with a lower bound <= `value`, else the last (also for null/NaN)."""
    *upper_buckets, default_bucket = lower_bounds
    cases = " ".join(
        f"WHEN nanvl({value}, NULL) >= {literal(lower_bounds[name])} THEN {literal(name)}"
        for name in upper_buckets
    )
    return expr(f"CASE {cases} ELSE {literal(default_bucket)} END")


def one_hot(value: str, categories: Iterable[str], prefix: str) -> dict[str, Column]:
    """One-hot encode as boolean `<prefix>_<category>` columns. Unknown values are false in all."""
    return {
        f"{prefix}_{category.lower().replace(' ', '_')}": expr(
            f"{value} <=> {literal(category)}"
        )
        for category in sorted(categories)
    }


def safe_ratio(numerator: str, denominator: str, default: float | None = 0.0) -> Column:
    """Divide, returning `default` for a zero denominator. Otherwise nulls propagate."""
    return expr(
        f"if(({denominator}) = 0, {literal(default)}, ({numerator}) / ({denominator}))"
    )


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide by a count and round half to even; return null for a zero count.

    Uses decimal division because doubles cannot distinguish an exact tie from a value close to it.
    """
    quotient = f"try_divide(cast({numerator} AS decimal(24, 6)), cast({denominator} AS decimal(18, 0)))"
    return expr(f"cast(bround({quotient}, {digits}) AS double)")


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns, for comparing wide rows for equality."""
    return expr(f"unhex(sha2(to_json(struct({', '.join(map(quoted, columns))})), 256))")
