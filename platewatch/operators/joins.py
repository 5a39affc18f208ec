"""Many-to-one joins that handle skewed join keys."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr, struct

from platewatch.session import BROADCAST_ROWS, SEGMENT_ROWS

JoinType = Literal["left", "inner", "left_semi"]

# Only the most frequent keys are salted. Any other key has under 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: JoinType = "left",
    spread_by: str = "row_id",
    row_weight: int = 1,
) -> DataFrame:
    """Join a lookup table with unique keys, using a broadcast join if small, else a salted join.

    `lookup_df` is evaluated twice, so materialize it first if it is expensive. `row_weight` scales
    its row count in the broadcast check, to account for rows wider than a key and a few numbers.
    """
    if lookup_df.count() * row_weight <= BROADCAST_ROWS.get(df.sparkSession):
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how, spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: JoinType = "left",
    spread_by: str = "row_id",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot and null keys with a hash of `spread_by`.

    Only lookup rows for hot keys are replicated. Passing `key_counts`, a precomputed `row_count`
    per key, avoids a pass over `df` and allows it to be a streaming DataFrame.
    """
    if key_counts is None:
        key_counts = df.groupBy(join_key).agg(count("*").alias("row_count"))
    rows_per_salt = SEGMENT_ROWS.get(df.sparkSession)
    hot_keys_df = broadcast(
        key_counts.filter(f"row_count > {rows_per_salt}")
        .orderBy(desc("row_count"), join_key)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            join_key,
            f"least(ceil(row_count / {rows_per_salt}), {_MAX_SALTS}) AS _salts",
        )
    )
    salt_count_expr = f"if({join_key} IS NULL, {_MAX_SALTS}, coalesce(_salts, 1))"
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", expr(f"pmod(xxhash64({spread_by}), {salt_count_expr})")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row, using a scalar subquery that runs once."""
    totals_struct = totals_df.select(struct("*")).scalar()
    return (
        df.withColumn("_totals", totals_struct).select("*", "_totals.*").drop("_totals")
    )
