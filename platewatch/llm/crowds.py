"""Link similar sets within dense blocks exactly, without emitting every pair.

A dense block is a group of sets that must all be compared, such as thousands of near-duplicates of
one page. Its `hub` is a member that is likely to be similar to most of the others. Each block is
partitioned into tiles of bounded size:

1. The hub is added to each tile, and the tile's members are compared in one matrix product.
2. Members connected to the hub already share a component. Only the rest are compared with every
   other tile.

A tile emits one edge per member, to the root of its component within that tile. Runtime and output
size are therefore linear in the size of a block of near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, expr, least, lit, when

from platewatch.llm.documents import join_with_auto_broadcast
from platewatch.operators.joins import lookup_join
from platewatch.session import Setting, compute_num_partitions
from platewatch.shipping import register_pickle_by_value
from platewatch.sources.scratch import materialize

# Target members per tile, assuming small sets. Every 1,000 shingles count as one extra member.
TILE_MEMBERS = Setting("spark.platewatch.llm.tileMembers", 1000)

_MATRIX_CELLS = 2**22


def link_dense_blocks(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as all similar pairs in each block.

    `members` has one row (`hub`, `node`, `size`) per member, including the hub, and `sets` holds
    each node's `shingles`. Both must be materialized.
    """
    register_pickle_by_value()
    tile_capacity = TILE_MEMBERS.get(members.sparkSession)

    def count_tiles(condition: Column) -> Column:
        load = F.sum(when(condition, 1 + col("size") / 1000).otherwise(0))
        return least(ceil(load / tile_capacity), count_if(condition))

    tile_counts = members.groupBy("hub").agg(count_tiles(lit(True)).alias("tiles"))
    with_tile_counts = lookup_join(
        members, materialize(tile_counts, "crowds"), "hub", spread_by="node"
    )
    tile_ids = expr(
        "if(node = hub, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))"
    )
    local_roots = _link_cells(
        with_tile_counts.withColumn("cell", explode(tile_ids)), sets, min_percent
    )

    is_disconnected = col("root") != col("hub")
    unresolved_blocks = (
        local_roots.filter("tiles > 1 AND node != hub")
        .groupBy("hub")
        .agg(
            count_tiles(is_disconnected).alias("stray_tiles"),
            count_tiles(~is_disconnected).alias("settled_tiles"),
        )
        .filter("stray_tiles > 0")
    )
    unresolved_blocks = materialize(unresolved_blocks, "unsettled")
    edges = local_roots.select("node", "root")
    if unresolved_blocks.isEmpty():
        return edges
    tile_pair_members = (
        lookup_join(
            local_roots.filter("node != hub").drop("tiles"),
            unresolved_blocks,
            "hub",
            "inner",
            "node",
        )
        .selectExpr(
            "*",
            "stray_tiles + settled_tiles AS tiles",
            "if(root != hub, pmod(xxhash64(node), stray_tiles),"
            " stray_tiles + pmod(xxhash64(node), settled_tiles)) AS tile",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(root != hub, tiles, stray_tiles) - 1)) AS partner",
        )
        .filter("tile != partner OR tiles = 1")
        .selectExpr(
            "*", "least(tile, partner) * tiles + greatest(tile, partner) AS cell"
        )
    )
    return edges.union(
        _link_cells(tile_pair_members, sets, min_percent).select("node", "root")
    )


def _link_cells(
    cell_members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Materialize each member's component `root` within its `cell`, using the hub if reachable."""

    def assign_roots(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        sizes = cell["size"].to_numpy()
        overlaps = _intersection_sizes(
            cell["shingles"].combine_chunks().flatten().to_numpy(), sizes
        )
        is_similar = overlaps * (100 + min_percent) >= min_percent * np.add.outer(
            sizes, sizes
        )
        hub_first_order = np.argsort(nodes != cell["hub"][0].as_py(), kind="stable")
        roots = pa.array(nodes[_component_roots(is_similar, hub_first_order)])
        return cell.select(["hub", "tiles", "node", "size"]).append_column(
            "root", roots
        )

    cell_members = cell_members.select("hub", "tiles", "cell", "node", "size")
    num_shingles = cell_members.agg(F.sum("size")).first()[0] or 0
    num_partitions = compute_num_partitions(
        cell_members.sparkSession, num_shingles, fewest_rows=10**5, most_rows=10**7
    )
    with_roots = (
        join_with_auto_broadcast(sets, cell_members, "node", "inner")
        .repartition(num_partitions, "hub", "cell")
        .groupBy("hub", "cell")
        .applyInArrow(
            assign_roots, "hub long, tiles long, node long, size long, root long"
        )
    )
    return materialize(with_roots, "linked")


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix, in chunks of columns."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    num_columns = int(columns.max(initial=-1)) + 1
    chunk_size = max(1, min(num_columns, _MATRIX_CELLS // len(sizes)))
    overlaps = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, num_columns, chunk_size):
        start, end = np.searchsorted(columns, [offset, offset + chunk_size])
        incidence = np.zeros((len(sizes), chunk_size), np.float32)
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each vertex's root: the first vertex in `order` from which it is reachable."""
    roots = np.full(len(order), -1)
    for root in order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
