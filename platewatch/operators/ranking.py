"""Top-k ranking and latest-record selection with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from platewatch.operators.tallies import add_record_weights

SortOrder = Sequence[Column | str]


def rank_rows(
    df: DataFrame,
    order: SortOrder,
    limit: int | None = None,
    within: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Number rows from 1 within each group, keeping the first `limit`.

    With a limit, Spark prunes each partition before the shuffle, so groups can be of any size.
    Without one, each group goes to a single task, so omit it only for small inputs like boroughs.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    if limit is None:
        return df.withColumn(rank_col, row_number)
    if within:
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")
    return df.orderBy(*order).limit(limit).withColumn(rank_col, row_number)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return rank_rows(df, order, 1, keys, "_place").drop("_place")


def get_latest_records(df: DataFrame, keys: Sequence[str] = ("camis",)) -> DataFrame:
    """Return the latest record per key (restaurant by default), excluding rows with a null key."""
    non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return get_first_per_group(
        non_null_df, keys, [desc("inspection_date"), desc("row_id")]
    )


def value_counts(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Return each non-null value with its `row_count` and descending frequency rank, `place`."""
    non_null_df = add_record_weights(df).select(column, "_rows").dropna()
    counts_df = non_null_df.groupBy(column).agg(expr("sum(_rows) AS row_count"))
    return rank_rows(counts_df, [desc("row_count"), column], limit)
