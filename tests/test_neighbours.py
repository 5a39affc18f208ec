"""Test nearest-neighbour search and the oversampling that uses it against brute force."""

import tracemalloc

import numpy as np
import pytest
from platewatch.models.datasets import feature_names
from platewatch.plans import datasets
from platewatch.plans.inputs import load_training_rows
from tests.support import collect_features_and_labels


def brute_force_neighbours(
    ids: np.ndarray, points: np.ndarray, k: int = 5
) -> list[tuple]:
    neighbours = []
    for row_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        sorted_indices = np.lexsort((ids, distances))
        for rank, index in enumerate(
            sorted_indices[ids[sorted_indices] != row_id][:k], 1
        ):
            neighbours.append((row_id, rank, ids[index], distances[index]))
    return neighbours


def assert_exact_neighbours(neighbours_df, ids: np.ndarray, points: np.ndarray) -> None:
    rows = sorted(zip(*neighbours_df.toArrow().to_pydict().values()))
    np.testing.assert_allclose(rows, brute_force_neighbours(ids, points), rtol=1e-12)


def test_neighbour_queries_match_brute_force_on_edge_cases(spark, invented_dir):
    training_df = load_training_rows(spark, invented_dir)
    ids, points, labels = collect_features_and_labels(training_df)
    is_minority = labels == np.bincount(labels).argmin()
    assert_exact_neighbours(
        datasets.minority_neighbours(spark, invented_dir),
        ids[is_minority],
        points[is_minority],
    )

    balanced_df = datasets.oversample_minority(spark, invented_dir)
    source_pairs = (
        balanced_df.filter("is_synthetic")
        .select("row_id", "neighbour_row_id")
        .collect()
    )
    neighbours = brute_force_neighbours(ids[is_minority], points[is_minority])
    assert len(source_pairs) == len(ids) - 2 * is_minority.sum()
    assert set(source_pairs) <= {
        (row_id, neighbour_id) for row_id, _, neighbour_id, _ in neighbours
    }
