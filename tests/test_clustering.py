"""Tests for hashing any number of features into fixed-size vectors."""

import numpy as np
import pytest

from skillsift.learning.clustering import build_hashed_vectors
from tests.support import collect_sorted_tuples


def compute_sketch(spark, matrix):
    rows = [
        (int(key), f"f{col_idx}", float(matrix[key, col_idx]))
        for key, col_idx in np.argwhere(matrix)
    ]
    entries_df = spark.createDataFrame(
        rows, "key bigint, feature string, value double"
    ).repartition(5)
    vectors = dict(
        collect_sorted_tuples(
            build_hashed_vectors(entries_df, "key", "feature", "value")
        )
    )
    return np.array([vectors[key] for key in range(len(matrix))])


def pairwise_squared_distances(points):
    return ((points[:, None] - points) ** 2).sum(axis=2)[
        np.triu_indices(len(points), 1)
    ]


def test_distances_are_exact_without_feature_collisions(spark):
    matrix = np.random.default_rng(1).random((12, 32))
    assert pairwise_squared_distances(compute_sketch(spark, matrix)) == pytest.approx(
        pairwise_squared_distances(matrix)
    )


def test_hashing_long_tail_features_preserves_size_and_approximate_distances(spark):
    rng = np.random.default_rng(2)
    matrix = rng.random((30, 3_000)) * (rng.random((30, 3_000)) < 0.05)
    vectors = compute_sketch(spark, np.vstack([matrix, matrix[0]]))
    assert vectors.shape == (31, 64) and (vectors[0] == vectors[-1]).all()
    ratios = pairwise_squared_distances(vectors[:-1]) / pairwise_squared_distances(
        matrix
    )
    assert ratios.mean() == pytest.approx(1, abs=0.15) and ratios.min() > 0.25
