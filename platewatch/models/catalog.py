"""Load and score models stored as framework-agnostic tables.

A catalog is a folder with the tables `saved_models`, `model_weights` (logistic models) and
`model_nodes` (forests and boosted trees). Deep trees grow with their training data, so nodes are
loaded lazily. Trees are fetched and applied in groups of bounded size, and the partial scores are
summed.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, desc, exp, expr, lit

from platewatch.functions.sql import literal, quoted
from platewatch.models.datasets import Scaler
from platewatch.models.families import FOREST, LOGISTIC, get_family
from platewatch.models.trees import Trees
from platewatch.session import GROUP_NODES, map_concurrently
from platewatch.shipping import broadcast
from platewatch.sources.paths import StoragePath
from platewatch.sources.scratch import materialize
from platewatch.sources.tables import read_table, table_path


class NoSuchModelError(LookupError):
    """Raised when the requested model is not in the catalog."""


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression over z-scored features."""

    intercept: float
    weights: Mapping[str, float]
    scaler: Scaler

    @classmethod
    def from_weights(cls, intercept: float, weights_pdf: pd.DataFrame) -> "LinearModel":
        weights_pdf = weights_pdf.sort_values("feature")
        moments = zip(weights_pdf["feature_mean"], weights_pdf["feature_scale"])
        weights = dict(zip(weights_pdf["feature"], weights_pdf["weight"]))
        return cls(
            intercept, weights, Scaler(dict(zip(weights_pdf["feature"], moments)))
        )

    @property
    def features(self) -> list[str]:
        return list(self.weights)

    def log_odds(self) -> Column:
        terms = (
            f"{literal(weight)} * {self.scaler.z_score(name)}"
            for name, weight in self.weights.items()
        )
        return expr(" + ".join([literal(self.intercept), *terms]))


class TreeGroup(NamedTuple):
    """A group of consecutive trees, with its total node count and a function that loads it."""

    nodes: int
    fetch: Callable[[], Trees]


TreeStep = tuple[TreeGroup, Callable[[DataFrame, Broadcast], DataFrame]]


@dataclass(frozen=True)
class TreeModel:
    """A forest, which averages probabilities, or boosted trees, which add log-odds to an intercept."""

    is_forest: bool
    intercept: float
    features: Sequence[str]
    nodes: DataFrame
    tree_sizes: Mapping[int, int]

    @classmethod
    def from_nodes(
        cls, is_forest: bool, intercept: float, nodes: DataFrame
    ) -> "TreeModel":
        """Build a model from a stored table with the `model_nodes` schema."""
        split_features = expr("collect_set(if(left_no < 0, NULL, feature))")
        tree_stats = sorted(
            nodes.groupBy("tree_no").agg(count("*"), split_features).collect()
        )
        features = sorted({name for _, _, names in tree_stats for name in names})
        tree_sizes = {tree_no: size for tree_no, size, _ in tree_stats}
        return cls(
            is_forest, 0.0 if is_forest else intercept, features, nodes, tree_sizes
        )

    @property
    def divisor(self) -> int:
        return len(self.tree_sizes) if self.is_forest else 1

    def inputs(self) -> list[Column]:
        """Return the feature columns to pass to a UDF.

        A model with no splits gets a constant column so the UDF can still infer the batch size.
        """
        return [col(quoted(name)).cast("double") for name in self.features] or [
            lit(0.0)
        ]

    def groups(self) -> Iterator[TreeGroup]:
        """Yield tree groups of at most `GROUP_NODES` nodes. A larger tree gets its own group."""
        max_nodes = GROUP_NODES.get(self.nodes.sparkSession)
        tree_nos = []
        num_nodes = 0
        for tree_no, size in self.tree_sizes.items():
            if tree_nos and num_nodes + size > max_nodes:
                yield TreeGroup(
                    num_nodes, partial(self._fetch, tree_nos[0], tree_nos[-1])
                )
                tree_nos, num_nodes = [], 0
            tree_nos.append(tree_no)
            num_nodes += size
        if tree_nos:
            yield TreeGroup(num_nodes, partial(self._fetch, tree_nos[0], tree_nos[-1]))

    def add_leaves(self, column: str, df: DataFrame, trees: Broadcast) -> DataFrame:
        """Sum each row's leaf values across a group of trees and add the result to `column`."""

        # Use a UDF, since nested CASE expressions for thousands of nodes are too large to compile.
        @arrow_udf("double")
        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            return pa.array(trees.value.total(np.stack(columns)))

        return df.withColumn(column, col(column) + sum_leaf_values(*self.inputs()))

    def probability(self, leaf_sum: Column) -> Column:
        raw_score = leaf_sum / self.divisor + self.intercept
        return raw_score if self.is_forest else sigmoid(raw_score)

    def _fetch(self, first_tree: int, last_tree: int) -> Trees:
        pdf = (
            self.nodes.where(col("tree_no").between(first_tree, last_tree))
            .toArrow()
            .to_pandas()
        )
        pdf = pdf.sort_values(["tree_no", "node_no"], ignore_index=True)
        node_index = pd.MultiIndex.from_frame(pdf[["tree_no", "node_no"]])

        def get_child_indices(child_col: str) -> np.ndarray:
            indices = node_index.get_indexer(
                pd.MultiIndex.from_frame(pdf[["tree_no", child_col]])
            )
            return np.where(pdf["left_no"] < 0, pdf.index, indices)

        return Trees(
            roots=np.flatnonzero(pdf["node_no"] == 0),
            feature=pd.Index(self.features).get_indexer(pdf["feature"]).clip(min=0),
            threshold=pdf["threshold"].to_numpy(),
            left=get_child_indices("left_no"),
            right=get_child_indices("right_no"),
            value=pdf["leaf_value"].to_numpy(),
            cover=pdf["cover"].to_numpy(),
        )


@dataclass(frozen=True)
class SavedModel:
    """A model and its catalog metadata."""

    model_id: int
    name: str
    version: str
    model: LinearModel | TreeModel


class ModelCatalog:
    """Loads saved models from the catalog tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def newest(self, name: str) -> SavedModel:
        """Return the most recently modified model in a family, regardless of version.

        Ties are broken by the highest model id.
        """
        entries = self._entries().where(
            f"model_name = {literal(get_family(name).name)}"
        )
        newest_first = entries.orderBy(desc("modified_at"), desc("model_id"))
        return self._one(newest_first, f"{name} model")

    def by_id(self, model_id: int) -> SavedModel:
        return self._one(
            self._entries().where(f"model_id = {int(model_id)}"), f"model {model_id}"
        )

    def all(self) -> list[SavedModel]:
        return self._load(self._entries())

    def _entries(self) -> DataFrame:
        if not StoragePath(
            self._spark, table_path(self._folder, "saved_models")
        ).exists():
            raise NoSuchModelError(f"There are no saved models in {self._folder}")
        return read_table(self._spark, self._folder, "saved_models")

    def _one(self, entries: DataFrame, description: str) -> SavedModel:
        for model in self._load(entries.limit(1)):
            return model
        raise NoSuchModelError(f"There is no {description} in {self._folder}")

    def _load(self, entries: DataFrame) -> list[SavedModel]:
        return map_concurrently(
            self._spark, self._open, entries.drop("modified_at").collect()
        )

    def _open(self, entry: Row) -> SavedModel:
        is_linear = entry.model_name == LOGISTIC.name
        table = "model_weights" if is_linear else "model_nodes"
        model_df = read_table(self._spark, self._folder, table).where(
            f"model_id = {entry.model_id}"
        )
        if is_linear:
            model = LinearModel.from_weights(
                entry.intercept, model_df.toArrow().to_pandas()
            )
        else:
            model = TreeModel.from_nodes(
                entry.model_name == FOREST.name, entry.intercept, model_df
            )
        return SavedModel(entry.model_id, entry.model_name, entry.model_version, model)


def with_probabilities(
    df: DataFrame, models: Mapping[str, LinearModel | TreeModel]
) -> DataFrame:
    """Add a failure probability column for each model, named after its key in `models`."""
    steps, probabilities = [], {}
    for name, model in models.items():
        require_features(df, model.features)
        if isinstance(model, LinearModel):
            probabilities[name] = sigmoid(model.log_odds())
        else:
            df = df.withColumn(name, lit(0.0))
            steps += [
                (group, partial(model.add_leaves, name)) for group in model.groups()
            ]
            probabilities[name] = model.probability(col(name))
    return apply_tree_groups(df, steps).withColumns(probabilities)


def apply_tree_groups(df: DataFrame, steps: Iterable[TreeStep]) -> DataFrame:
    """Broadcast each step's tree group and apply its transform to the DataFrame.

    When the next group would push the active broadcasts over `GROUP_NODES` nodes, the intermediate
    result is materialized and those broadcasts are destroyed first.
    """
    spark = df.sparkSession
    broadcasts = []
    num_nodes = 0
    for group, transform in steps:
        if broadcasts and num_nodes + group.nodes > GROUP_NODES.get(spark):
            df, num_nodes = materialize(df, "partial"), 0
            while broadcasts:
                broadcasts.pop().destroy()
        broadcasts.append(broadcast(spark, group.fetch()))
        df = transform(df, broadcasts[-1])
        num_nodes = num_nodes + group.nodes
    return df


def require_features(df: DataFrame, features: Iterable[str]) -> None:
    """Raise `ValueError` if any model feature is missing from `df`, matching by column name."""
    if missing := sorted(set(features) - set(df.columns)):
        raise ValueError(
            f"The model uses features that the table lacks: {', '.join(missing)}"
        )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
