"""Decision tree predictions and exact Shapley values for one batch of records within a task.

A batch is a matrix with one row per feature and one column per record.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss

# Paths with at most this many features use a lookup table of all split outcome combinations.
_TABULATED_FEATURES = 8
_QUADRATURES = {num_points: leggauss(num_points) for num_points in range(1, 17)}
# Chunk sizes: the number of leaves traced at once and of array elements computed at once.
_TRACED_LEAVES = 20_000
_BLOCK_CELLS = 2**17
# Up to this size, node offsets fit in int8 and whole-array comparisons are faster than indexing.
_SMALL_TREE_NODES = 127


class Trees(NamedTuple):
    """Flat node arrays, ordered by tree with the root first. A leaf's children point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def total(self, batch: np.ndarray) -> np.ndarray:
        """Sum each record's leaf values across all trees."""
        total = np.zeros(batch.shape[1])
        for root, size in zip(self.roots, np.diff(self.roots, append=len(self.left))):
            if size <= _SMALL_TREE_NODES:
                total += self.value[root : root + size].take(
                    self._sift(batch, root, root)
                )
            else:
                total += self.value[self._descend(batch, root)]
        return total

    def _sift(self, batch: np.ndarray, root: int, node: int) -> np.ndarray:
        """Evaluate every split under `node` and return each record's leaf offset from `root`."""
        if self.left[node] == node:
            return np.int8(node - root)
        left, right = (
            self._sift(batch, root, children[node])
            for children in (self.left, self.right)
        )
        goes_left = batch[self.feature[node]] <= self.threshold[node]
        return right + goes_left.view(np.int8) * (left - right)

    def _descend(self, batch: np.ndarray, root: int) -> np.ndarray:
        """Return each record's leaf index by traversing its decision path."""
        record_indices = np.arange(batch.shape[1])
        nodes = np.full(len(record_indices), root)
        while not np.array_equal(left := self.left[nodes], nodes):
            goes_left = (
                batch[self.feature[nodes], record_indices] <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, left, self.right[nodes])
        return nodes

    def paths(self) -> Iterator["LeafPaths"]:
        """Yield all root-to-leaf paths, grouped by the number of features they split on."""
        nodes = np.arange(len(self.left))
        is_leaf = self.left == nodes
        parents = np.full(len(nodes), -1)
        parents[self.left[~is_leaf]] = parents[self.right[~is_leaf]] = nodes[~is_leaf]
        for leaves in np.array_split(
            nodes[is_leaf], is_leaf.sum() // _TRACED_LEAVES + 1
        ):
            is_on_path, *path_arrays = self._trace(leaves, parents)
            lengths = is_on_path.sum(axis=1)
            for length in np.unique(lengths):
                indices = np.flatnonzero(lengths == length)
                features = np.nonzero(is_on_path[indices])[1].reshape(
                    len(indices), length
                )
                packed = (
                    array[indices[:, None], features, None] for array in path_arrays
                )
                yield LeafPaths(
                    self.value[leaves[indices], None, None], features, *packed
                )

    def _trace(self, leaves: np.ndarray, parents: np.ndarray) -> list[np.ndarray]:
        """Return the on-path mask, interval bounds and cover fraction per leaf and feature."""
        shape = len(leaves), self.feature.max() + 1
        is_on_path, low, high, cover_fraction = (
            np.full(shape, x) for x in (False, -np.inf, np.inf, 1.0)
        )
        rows, nodes = np.arange(len(leaves)), leaves
        while (has_parent := parents[nodes] >= 0).any():
            rows = rows[has_parent]
            children = nodes[has_parent]
            nodes = parents[children]
            index = (rows, self.feature[nodes])
            threshold = self.threshold[nodes]
            is_left = self.left[nodes] == children
            is_on_path[index] = True
            low[index] = np.maximum(low[index], np.where(is_left, -np.inf, threshold))
            high[index] = np.minimum(high[index], np.where(is_left, threshold, np.inf))
            cover_fraction[index] *= self.cover[children] / self.cover[nodes]
        return [is_on_path, low, high, cover_fraction]


class LeafPaths(NamedTuple):
    """A group of root-to-leaf paths for path-dependent TreeSHAP (Lundberg et al., 2020).

    A leaf contributes its value times one factor per path feature: an indicator that the record is
    in the feature's interval if the feature is in the coalition, else the fraction of training rows
    in it. The Shapley values of this product are polynomial integrals (Owen, 1972), which Gaussian
    quadrature computes exactly. Array axes are (leaf, path feature, record).
    """

    value: np.ndarray
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @property
    def expected_value(self) -> float:
        return (self.value * self.share.prod(axis=1, keepdims=True)).sum()

    def add_shapley_values(self, batch: np.ndarray, totals: np.ndarray) -> None:
        """Add these leaves' contributions in place to `totals`, which has the shape of `batch`."""
        num_leaves, path_length = self.features.shape
        block_size = 1 + _BLOCK_CELLS // (
            (path_length + 1) * max(batch.shape[1], 2**_TABULATED_FEATURES)
        )
        for start in range(0, num_leaves if path_length else 0, block_size):
            block = LeafPaths(*(field[start : start + block_size] for field in self))
            for features, values in zip(block.features, block._shapley_values(batch)):
                for feature, contribution in zip(features, values):
                    totals[feature] += contribution

    def _shapley_values(self, batch: np.ndarray) -> Iterable[np.ndarray]:
        feature_values = batch[self.features]
        in_interval = (feature_values > self.low) & (feature_values <= self.high)
        if in_interval.shape[1] > _TABULATED_FEATURES:
            return self._integrate(in_interval)
        bits = np.arange(in_interval.shape[1], dtype=np.uint8)[:, None]
        lookup_tables = self._integrate(np.arange(2 ** len(bits)) >> bits & 1)
        bitmasks = (in_interval.view(np.uint8) * (1 << bits)).sum(
            axis=1, dtype=np.uint8
        )
        return (
            table.take(bitmask, axis=1)
            for table, bitmask in zip(lookup_tables, bitmasks)
        )

    def _integrate(self, in_interval: np.ndarray) -> np.ndarray:
        delta = in_interval - self.share
        integral = 0.0
        num_points = self.features.shape[1] // 2 + 1
        for point, weight in zip(
            *(_QUADRATURES.get(num_points) or leggauss(num_points))
        ):
            factors = self.share + delta * (point + 1) / 2
            integral += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
        return self.value * delta * integral
