"""Queries that score records and explain predictions using the data directory's model catalog."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs.modelling import write_scores
from platewatch.models import explain, scoring
from platewatch.models.catalog import ModelCatalog, with_probabilities
from platewatch.models.datasets import IS_TEST
from platewatch.models.families import BOOSTED, FOREST, LOGISTIC
from platewatch.operators.lookups import risk_cards
from platewatch.operators.ranking import get_latest_records
from platewatch.plans.inputs import load_features, load_model_matrix
from platewatch.sources.scratch import checkpoint, create_scratch_path


def score_with_newest_model(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Write and return each row's risk score, using `model_id` or the latest boosted model."""
    output_path = create_scratch_path(spark, "scored")
    return write_scores(load_features(spark, data_dir), data_dir, output_path, model_id)


def model_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each restaurant's risk card using the latest boosted model instead of past failures."""
    model = ModelCatalog(spark, data_dir).newest(BOOSTED.name).model
    display_columns = ["camis", "dba", "boro", "cuisine_description", "inspection_date"]
    latest_df = get_latest_records(
        load_model_matrix(spark, data_dir, keep=display_columns)
    )
    return risk_cards(
        with_probabilities(latest_df, {"probability": model}), "probability"
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every version of each saved model on the test years."""
    models = ModelCatalog(spark, data_dir).all()
    return scoring.compare(load_model_matrix(spark, data_dir).filter(IS_TEST), models)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test row's per-feature log-odds contributions for the latest logistic model."""
    model = ModelCatalog(spark, data_dir).newest(LOGISTIC.name).model
    return explain.linear_attributions(_load_test_rows(spark, data_dir), model)


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test row's exact Shapley values for the latest forest and boosted models."""
    catalog = ModelCatalog(spark, data_dir)
    test_df = _load_test_rows(spark, data_dir)

    def compute_attributions(model_name: str) -> DataFrame:
        attributions_df = explain.tree_attributions(
            test_df, catalog.newest(model_name).model
        )
        return attributions_df.selectExpr(f"'{model_name}' AS model_name", "*")

    return compute_attributions(FOREST.name).unionByName(
        compute_attributions(BOOSTED.name)
    )


def restaurant_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each restaurant's current risk."""
    model = ModelCatalog(spark, data_dir).newest(LOGISTIC.name).model
    latest_df = get_latest_records(
        load_model_matrix(spark, data_dir, keep=["camis", "inspection_date"])
    )
    return explain.risk_reasons(checkpoint(latest_df), model)


def _load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_matrix(spark, data_dir).filter(IS_TEST)
