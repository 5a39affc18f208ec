"""Running risk metrics per restaurant, in event-time order regardless of arrival order.

Counts, the worst score, the latest row and the latest passing row are merged with sum and max. The
current failure streak is the number of failed rows after the latest pass. A late-arriving pass can
split that streak, so its failures are stored as individual rows in a second table. This avoids
holding a restaurant's history in a single state value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platewatch.functions.outcomes import risk_level
from platewatch.operators.joins import lookup_join
from platewatch.operators.labels import add_label
from platewatch.schema import LABEL
from platewatch.sources.keyed_table import KeyedTable
from platewatch.sources.scratch import checkpoint
from platewatch.streaming.runner import for_each_tagged_batch

# Column name -> (merge function, per-row input expression).
_RUNNING_AGGREGATES = {
    "row_count": ("sum", "1L"),
    "failed_rows": ("sum", f"bigint({LABEL})"),
    "worst_score": ("max", "score"),
    "last_row": ("max", "struct(inspection_date, row_id, score)"),
    "last_pass": ("max", f"if({LABEL} = 0, struct(inspection_date, row_id), NULL)"),
}


class RestaurantRiskStore:
    """Per-restaurant risk metrics persisted under `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str, max_changes: int = 32):
        self._totals = KeyedTable(spark, f"{base_dir}/totals", ["camis"], max_changes)
        self._open_failures = KeyedTable(
            spark, f"{base_dir}/open_failures", ["camis", "row_id"], max_changes
        )

    def follow(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges each batch of records into the store."""
        return for_each_tagged_batch(records, self.absorb)

    def absorb(self, records: DataFrame, tag: str) -> None:
        """Upsert metrics for the restaurants in `records`, unless `tag` was already processed."""
        if self._totals.upserted(tag) is not None:
            return
        labelled = add_label(records.filter("camis IS NOT NULL"))
        totals = checkpoint(self._merged_totals(labelled))
        if self._open_failures.upserted(tag) is None:
            self._remember(
                _get_failures_since_last_pass(labelled.filter(f"{LABEL} = 1"), totals),
                tag,
            )
        failures = self._open_failures.read(near=totals)
        streaks = (
            _get_failures_since_last_pass(failures, totals).groupBy("camis").count()
        )
        updated_totals = totals.join(streaks, "camis", "left").selectExpr(
            "camis", *_RUNNING_AGGREGATES, "coalesce(count, 0) AS current_fail_streak"
        )
        self._totals.upsert(updated_totals, tag)

    def read(self) -> DataFrame:
        """Return the current risk metrics, one row per restaurant."""
        restaurants = self._totals.read().selectExpr(
            "camis",
            "row_count",
            "failed_rows / row_count AS fail_rate",
            "worst_score",
            "last_row.inspection_date AS last_date",
            "last_row.score AS last_score",
            "current_fail_streak",
        )
        return restaurants.withColumn("risk_level", risk_level("fail_rate"))

    def _remember(self, failures: DataFrame, tag: str) -> None:
        """Upsert open failures. Periodic compaction drops those that precede the latest pass."""
        if self._open_failures.needs_compaction():
            self._open_failures.compact(
                lambda stored: _get_failures_since_last_pass(
                    stored, self._totals.read(near=stored)
                )
            )
        self._open_failures.upsert(failures, tag)

    def _merged_totals(self, labelled: DataFrame) -> DataFrame:
        partial_totals = labelled.selectExpr(
            "camis",
            *(f"{expr} AS {name}" for name, (_, expr) in _RUNNING_AGGREGATES.items()),
        )
        if self._totals.exists():
            batch_keys = labelled.select("camis").distinct()
            stored = self._totals.read(near=labelled).join(
                batch_keys, "camis", "left_semi"
            )
            partial_totals = stored.select(*partial_totals.columns).unionByName(
                partial_totals
            )
        return partial_totals.groupBy("camis").agg(
            *(
                F.expr(f"{agg_fn}({name}) AS {name}")
                for name, (agg_fn, _) in _RUNNING_AGGREGATES.items()
            )
        )


def _get_failures_since_last_pass(failures: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the failed rows with no later pass, for the restaurants in `totals`."""
    return (
        lookup_join(failures, totals.select("camis", "last_pass"), "camis", "inner")
        .filter("last_pass IS NULL OR struct(inspection_date, row_id) > last_pass")
        .select("row_id", "camis", "inspection_date")
    )
