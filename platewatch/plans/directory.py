"""Registry of the built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import (
    dashboard,
    datasets,
    evaluation,
    features,
    ingestion,
    quick,
    scoring,
    training,
    updates,
)


def _discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_queries(
    ingestion, features, datasets, training, evaluation, scoring, dashboard, updates
)
# Same as QUERIES, but tree model tuning is limited to two small hyperparameter configurations.
QUICK_QUERIES = QUERIES | _discover_queries(quick)
