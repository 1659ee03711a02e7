"""Test that embedding deduplication exactly matches a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from isotherm.llm import plans
from isotherm.llm.embedding_dedup import (
    CosineJoinConfig,
    cluster_duplicate_embeddings,
    find_similar_pairs,
)
from isotherm.llm.tables import read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import brute_force_components, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows, threshold=0.93):
    keys, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    clusters = brute_force_components(
        keys, lambda a, b: labels[a] == labels[b] and similarities[a, b] >= threshold
    )
    return [
        (key, n_links, cluster_id, key == cluster_id)
        for key, cluster_id, n_links in clusters
    ]


@pytest.fixture(scope="module")
def clustered():
    """Generate anisotropic clusters with cosine similarities around the threshold; a third of rows share one vector."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 24)) / np.arange(1, 25) ** 0.5
    vectors = centroids[rng.integers(12, size=400)] + rng.normal(
        scale=0.12, size=(400, 24)
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 200, axis=0)])
    return list(
        zip(
            rng.permutation(600).tolist(),
            vectors.tolist(),
            rng.integers(2, size=600).tolist(),
        )
    )


def test_sample_embeddings(spark, sample_dir):
    rows = collect_rows(read_table(spark, sample_dir, "embeddings"))
    assert_same_rows(
        plans.near_duplicate_embeddings(spark, sample_dir), brute_force_dedup(rows)
    )


def test_many_tiles_without_broadcasts(spark, clustered, no_broadcasts):
    clusters = cluster_duplicate_embeddings(
        create_small_dataframe(spark, clustered, VECTORS_SCHEMA),
        CosineJoinConfig(tile_rows=16),
    )
    assert_same_rows(clusters, brute_force_dedup(clustered))


def test_without_labels(spark, clustered):
    clusters = cluster_duplicate_embeddings(
        create_small_dataframe(spark, clustered, VECTORS_SCHEMA),
        CosineJoinConfig(threshold=0.6),
        label=None,
    )
    assert_same_rows(
        clusters,
        brute_force_dedup([(key, vector, 0) for key, vector, _ in clustered], 0.6),
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        ((100 + i, vector, 1), (0, 100 + i, True))
        for i, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        ((1, [1.0, 0.0], None), (0, 1, True)),
        ((2, [1.0, 0.0], None), (0, 2, True)),
        # Cosine similarity exactly at the threshold, and just below it.
        ((3, [1.0, 0.0], 1), (1, 3, True)),
        ((4, [4.0, 3.0], 1), (1, 3, False)),
        ((5, [4.0, -3.000000001], 1), (0, 5, True)),
        ((6, [1e300, 0.0, 1e300], 1), (1, 6, True)),
        ((7, [1e-300, 0.0, 1e-300], 1), (1, 6, False)),
        ((8, [1.0, 0.0], 2), (2, 8, True)),
        ((8, [1.0, 0.0], 2), (2, 8, True)),
        ((None, [2.0, 0.0], 2), (2, 8, False)),
    ]
    vectors = add_conflicting_columns(
        create_small_dataframe(spark, [row for row, _ in cases], VECTORS_SCHEMA),
        "key",
        "group",
        "kept",
    )
    assert_same_rows(
        cluster_duplicate_embeddings(vectors, CosineJoinConfig(0.8)),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_table(spark):
    assert cluster_duplicate_embeddings(
        create_small_dataframe(spark, [], VECTORS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    ("dimensions", "limit"), [(1, 0.5), (3, 0.99), (16, 0.2), (16, 0.8), (300, 0.15)]
)
def test_early_pruning_keeps_all_similar_pairs(dimensions, limit):
    a, b = np.random.default_rng(4).normal(size=(2, 300, dimensions))
    a, b = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) for vectors in (a, b)
    )
    rows, columns, similarities = find_similar_pairs(a, b, limit)
    assert len(rows) and np.array_equal((rows, columns), np.nonzero(a @ b.T >= limit))
    assert similarities == pytest.approx((a @ b.T)[rows, columns])
