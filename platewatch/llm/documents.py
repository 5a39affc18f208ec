"""Document keys and helpers for joining per-document results back to the source rows."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from platewatch.session import BROADCAST_ROWS


def doc_key() -> Column:
    """Build a join key that matches only duplicate rows, even when IDs are null or reused.

    Unlike a hash of the text alone, it avoids skew when many documents have the same text.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_with_auto_broadcast(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join `df` to `lookup`, broadcasting `lookup` if its row count is within the threshold.

    `lookup` should be materialized and narrow, with only a few numbers per document.
    """
    should_broadcast = lookup.count() <= BROADCAST_ROWS.get(df.sparkSession)
    return df.join(broadcast(lookup) if should_broadcast else lookup, key, how)


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: Literal["left_anti", "left_semi"]
) -> DataFrame:
    """Anti-join or semi-join `docs` against the `doc_key` column of the materialized `keys`."""
    key_col = unique_column_name(docs, "doc_key")
    join_keys = keys.select(col("doc_key").alias(key_col))
    return join_with_auto_broadcast(
        docs.withColumn(key_col, doc_key()), join_keys, key_col, how
    ).drop(key_col)
