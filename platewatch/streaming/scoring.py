"""Score new and corrected rows as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from platewatch.jobs.incremental import merge_updates
from platewatch.models.catalog import SavedModel
from platewatch.models.datasets import model_matrix
from platewatch.models.scoring import score
from platewatch.operators.features import (
    FEATURE_INPUTS,
    FeatureFit,
    point_in_time_features,
)
from platewatch.operators.updates import VERSION, row_versions
from platewatch.sources.keyed_table import KeyedTable
from platewatch.sources.scratch import materialize
from platewatch.streaming.runner import for_each_tagged_batch

SCORE_KEYS = ("update_id",)
_OUTPUT_COLUMNS = ("update_id", "pulled_at", "row_id", "camis", "inspection_date")


def score_arrivals(
    updates: DataFrame,
    records: KeyedTable,
    scores: KeyedTable,
    fit: FeatureFit,
    model: SavedModel,
) -> DataStreamWriter:
    """Upsert each batch's `score_updates` result into `scores`, then merge the batch into `records`.

    Scores are independent of batch count and size, provided batches are in ingestion order.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if scores.upserted(tag) is None:
            scores.upsert(score_updates(records.read(), batch_df, fit, model), tag)
        if records.upserted(tag) is None:
            merge_updates(records, batch_df, tag)

    return for_each_tagged_batch(updates, process_batch)


def score_updates(
    stored: DataFrame, updates: DataFrame, fit: FeatureFit, model: SavedModel
) -> DataFrame:
    """Score each applied update using point-in-time features as of just after that update.

    `update_id` defines ingestion order, so later updates never leak into earlier scores. Rates and
    imputation values are fixed by `fit`. Duplicate updates and stale ones (older than the row's
    current version) are neither applied nor scored.
    """
    columns = (*FEATURE_INPUTS, *VERSION)
    versions = row_versions(stored.select(*columns), updates.select(*columns))
    features = point_in_time_features(materialize(versions, "versions"), fit)
    passthrough_columns = [name for name in _OUTPUT_COLUMNS if name != "row_id"]
    return score(
        model_matrix(features, keep=passthrough_columns), model, _OUTPUT_COLUMNS
    )
