"""Training data preparation: feature matrix, train/test split, scaling, folds and oversampling."""

from pyspark.sql import DataFrame, SparkSession

from platewatch import presets
from platewatch.models import datasets, oversampling
from platewatch.models.datasets import IS_TRAINING, Scaler, add_split, store_matrix
from platewatch.models.screening import screen_features
from platewatch.operators.features import FeatureFit, build_features
from platewatch.operators.history import TABLE_ORDER, add_table_sort_key
from platewatch.plans.inputs import (
    load_labelled_records,
    load_model_matrix,
    records,
    load_training_rows,
)
from platewatch.schema import LABEL
from platewatch.sources.scratch import create_scratch_path
from platewatch.sources.tables import write_stage


def prepare_model_data(
    spark: SparkSession, data_dir: str, test_year: int = presets.FIRST_TEST_YEAR
) -> DataFrame:
    """Return the feature matrix with no missing values, split by year. Logs each split's size."""
    datasets.log_splits(add_split(load_labelled_records(spark, data_dir), test_year))
    return load_model_matrix(spark, data_dir, test_year)


def prepare_holdout_data(
    spark: SparkSession, data_dir: str, test_year: int = presets.FIRST_TEST_YEAR
) -> DataFrame:
    """Build a feature matrix fitted on training years only, omitting findings to avoid leakage."""
    records_df = records(spark, data_dir)
    feature_fit = FeatureFit.learn(add_split(records_df, test_year).filter(IS_TRAINING))
    return datasets.model_matrix(
        build_features(records_df, fit=feature_fit), test_year, without_findings=True
    )


def screen_failure_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feature as a univariate failure predictor on the training and test splits."""
    return screen_features(load_model_matrix(spark, data_dir))


def split_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, class distribution and balanced class weights of each split."""
    return datasets.class_balance(add_split(load_labelled_records(spark, data_dir)))


def standardize_features(
    spark: SparkSession, data_dir: str, scaler_path: str | None = None
) -> DataFrame:
    """Convert features to z-scores using training set statistics, and save the fitted scaler."""
    features_df = store_matrix(load_model_matrix(spark, data_dir)).drop(LABEL)
    scaler = Scaler.fit(
        features_df.filter(IS_TRAINING), datasets.feature_names(features_df)
    )
    if scaler is None:
        return features_df.limit(0)
    write_stage(
        scaler.to_table(spark), scaler_path or create_scratch_path(spark, "scaler")
    )
    return scaler.apply(features_df)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to stratified 5-fold and 3-fold splits, in timeline order."""
    train_df = add_table_sort_key(
        add_split(load_labelled_records(spark, data_dir)).filter(IS_TRAINING)
    )
    folds_df = datasets.add_folds(train_df, [5, 3], TABLE_ORDER)
    return folds_df.select("row_id", LABEL, "fold_of_5", "fold_of_3")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest same-class neighbours of each minority-class training row."""
    return oversampling.minority_neighbours(load_training_rows(spark, data_dir))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set, balanced with synthetic minority-class rows."""
    return oversampling.oversample(load_training_rows(spark, data_dir))
