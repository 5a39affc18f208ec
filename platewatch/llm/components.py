"""Distributed connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from platewatch.operators.joins import lookup_join
from platewatch.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `input_edges` must have two integer columns. A node's parent is its smallest neighbour. Each
    iteration points nodes at their grandparents and moves all other edges to the parents of their
    endpoints (Liu and Tarjan, 2019), halving path lengths until every component is a star. Each
    iteration is materialized, and joins on high-degree nodes are salted.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter("one != other")
            .groupBy(
                greatest("one", "other").alias("high"),
                least("one", "other").alias("low"),
            )
            .agg(F.max("moved").alias("moved"))
        )

    initial_edges = input_edges.toDF("one", "other").withColumn("moved", lit(True))
    edges = materialize(canonicalize_edges(initial_edges), "edges")
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        with_parents = lookup_join(edges, parents, "high", spread_by="low")
        with_parents = lookup_join(
            with_parents, parents.toDF("low", "low_parent"), "low", spread_by="high"
        )
        next_edges = with_parents.selectExpr(
            "if(low = parent, high, parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low != parent OR low_parent IS NOT NULL AS moved",
        )
        edges = materialize(canonicalize_edges(next_edges), "edges")
    return edges.selectExpr("high AS node", "low AS root")
