"""Restaurant inspection analytics and failure-risk models on Apache Spark."""

from platewatch.models.catalog import ModelCatalog
from platewatch.models.datasets import model_matrix, store_matrix
from platewatch.models.evaluation import evaluate
from platewatch.models.families import BOOSTED, FOREST, LOGISTIC
from platewatch.operators.cleaning import clean
from platewatch.operators.features import FeatureFit, build_features
from platewatch.session import build_session
from platewatch.sources.csv_files import read_export

__all__ = [
    "BOOSTED",
    "FOREST",
    "LOGISTIC",
    "FeatureFit",
    "ModelCatalog",
    "build_features",
    "build_session",
    "clean",
    "evaluate",
    "model_matrix",
    "read_export",
    "store_matrix",
]
