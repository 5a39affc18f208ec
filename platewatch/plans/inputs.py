"""Input loaders shared by multiple queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch import presets
from platewatch.models.datasets import IS_TRAINING, model_matrix
from platewatch.operators.features import build_features, select_feature_inputs
from platewatch.operators.labels import add_label, add_score_label
from platewatch.schema import MODEL_FEATURES
from platewatch.sources.scratch import materialize
from platewatch.sources.tables import read_table

# Snapshot date of the export. Later inspection dates are invalid.
EXPORT_DATE = date(2025, 12, 12)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned inspection records."""
    return read_table(spark, data_dir, "inspections")


def load_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned records and label them using the full failure rule."""
    return add_label(records(spark, data_dir))


def load_score_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned records and label them using only the score."""
    return add_score_label(records(spark, data_dir))


def load_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build features from the cleaned records, retaining required inputs and `keep` columns."""
    return build_features(select_feature_inputs(records(spark, data_dir), keep))


def load_model_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build features as in `load_features`, without materializing those that no model uses."""
    input_df = select_feature_inputs(records(spark, data_dir), keep)
    return build_features(input_df, needed=[*MODEL_FEATURES, *keep])


def load_model_matrix(
    spark: SparkSession,
    data_dir: str,
    test_year: int = presets.FIRST_TEST_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the model matrix from the cleaned records."""
    return model_matrix(
        load_model_features(spark, data_dir, keep), test_year, keep=keep
    )


def load_training_rows(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize and return the training split of the model matrix."""
    return materialize(
        load_model_matrix(spark, data_dir, keep=keep).filter(IS_TRAINING), "training"
    )
