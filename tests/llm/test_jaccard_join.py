"""Test that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from isotherm.llm import plans
from isotherm.llm.count_tree import CountTree, build_count_vectors
from isotherm.llm.jaccard_join import JaccardJoinConfig, cluster_duplicate_documents
from isotherm.llm.tables import read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import (
    brute_force_components,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force_jaccard_clusters(rows, shingle_words=5, min_percent=80):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + shingle_words])
            for start in range(max(len(tokens) - shingle_words + 1, 1))
            if tokens
        }

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    shingle_sets = [build_shingles(text) for _, text in rows]
    clusters = brute_force_components([key for key, _ in rows], is_similar)
    return [
        (key, len(shingles), cluster_id, n_links)
        for (key, cluster_id, n_links), shingles in zip(clusters, shingle_sets)
    ]


@pytest.fixture(scope="module")
def tangled():
    """Generate near-duplicates around the threshold, a transitive chain, exact duplicates and a shared passage."""
    rng = random.Random(1)
    passage = random_text(rng, 40)
    base_words = random_words(rng, 120)
    chain_words = random_words(rng, 400)
    texts = [f"{passage}\n{random_text(rng, rng.randint(0, 30))}" for _ in range(60)]
    texts += [
        " ".join("x" if rng.random() < 0.02 else word for word in base_words)
        for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [random_text(rng, 30)] * 90 + [
        random_text(rng, rng.randint(1, 200)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_corpus(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        plans.near_duplicate_documents(spark, sample_dir),
        brute_force_jaccard_clusters(rows),
    )


def test_many_shards_and_tiles_without_broadcasts(spark, tangled, no_broadcasts):
    config = JaccardJoinConfig(shard_bytes=20_000, tile_shingles=10_000)
    assert_same_rows(
        cluster_duplicate_documents(
            create_small_dataframe(spark, tangled, DOCS_SCHEMA), config
        ),
        brute_force_jaccard_clusters(tangled),
    )


def test_skipping_connected_pairs_preserves_clusters(spark, tangled):
    clusters = cluster_duplicate_documents(
        create_small_dataframe(spark, tangled, DOCS_SCHEMA),
        JaccardJoinConfig(tile_shingles=3000),
        count_links=False,
    )
    assert_same_rows(
        clusters, [row[:3] for row in brute_force_jaccard_clusters(tangled)]
    )


def test_custom_shingle_size_and_threshold(spark, tangled):
    config = JaccardJoinConfig(shingle_words=2, min_percent=50, groups=8)
    assert_same_rows(
        cluster_duplicate_documents(
            create_small_dataframe(spark, tangled, DOCS_SCHEMA), config
        ),
        brute_force_jaccard_clusters(tangled, 2, 50),
    )


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(150_000)))
    cases = [
        ((1, None), (0, 1, 0)),
        ((2, ""), (0, 2, 0)),
        ((3, " \t\n"), (0, 3, 0)),
        ((4, "Two\x0bWords"), (1, 4, 2)),
        ((5, " two  words "), (1, 4, 2)),
        ((None, "two words"), (1, 4, 2)),
        ((6, "two\u00a0words"), (1, 6, 0)),
        ((7, "É"), (1, 7, 0)),
        ((8, "é"), (1, 8, 1)),
        ((8, "é"), (1, 8, 1)),
        # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
        ((9, "a b c d e f g"), (3, 9, 0)),
        ((10, "a b c d e f g h"), (4, 10, 1)),
        ((11, "a b c d e f g h i"), (5, 10, 1)),
        ((12, long_text), (149_996, -(2**63), 1)),
        ((-(2**63), f"{long_text} more"), (149_997, -(2**63), 1)),
        ((None, "alone"), (1, None, 0)),
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, [row for row, _ in cases], DOCS_SCHEMA),
        "key",
        "node",
        "shard",
        "digest",
    )
    assert_same_rows(
        cluster_duplicate_documents(docs),
        [(key, *expected) for (key, _), expected in cases],
    )


def test_empty_table(spark):
    assert cluster_duplicate_documents(
        create_small_dataframe(spark, [], DOCS_SCHEMA)
    ).isEmpty()


def test_count_tree_search_matches_brute_force_overlap_bound():
    rng = random.Random(2)
    config = JaccardJoinConfig()
    count_vectors = build_count_vectors(
        [
            config.shingles(random_text(rng, rng.randint(5, 300)).encode())
            for _ in range(400)
        ],
        32,
    )
    sizes = count_vectors.sum(axis=1, dtype=int)
    expected = config.enough(
        np.minimum(count_vectors[:, None], count_vectors).sum(axis=2, dtype=int),
        sizes[:, None] + sizes,
    )
    actual = np.zeros_like(expected)
    for query_indices, member_indices, candidate_mask in CountTree(
        count_vectors
    ).search(count_vectors, config.enough):
        actual[np.ix_(query_indices, member_indices)] = candidate_mask
    assert (actual == expected).all()
    assert expected.mean() < 0.01
