"""Helpers for fitting Spark ML models that can score in any session."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame


def fit_for_scoring(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit the estimator and return the model without its training summary.

    The summary references the session, which Spark 4.1 cannot serialize once it has been used
    with an `Observation`. Keeping the summary would then make scoring fail.
    """
    model = estimator.fit(train_df)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model


def logistic_model(
    coefficients: Sequence[float], intercept: float
) -> LogisticRegressionModel:
    """Build a Spark ML model from coefficients. It scores, saves and loads like a fitted model."""
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"LogisticRegression_{uuid4().hex[:12]}",
        Vectors.dense(coefficients),
        float(intercept),
    )
    return LogisticRegressionModel(java_model)
