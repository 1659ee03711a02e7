"""Tests for sequence packing: exact token coverage, source and cluster constraints, and best-fit bin selection."""

import random
from collections import Counter, defaultdict

import pytest

from isotherm.llm import plans
from isotherm.llm.packing import PackingConfig, best_fit, pack_sequences
from isotherm.llm.tables import read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, source string, cluster bigint, n_tokens bigint"


def assert_contiguous(spans, limit):
    """Assert that the ``(start, length)`` spans are contiguous from 0 and end at or before ``limit``."""
    end = 0
    for start, length in sorted(spans):
        assert start == end
        end += length
    assert end <= limit


def validate_and_get_fill_ratio(chunks, doc_sizes, config):
    """Validate the packed chunks against ``doc_sizes`` and ``config``, and return the fraction of bin capacity used."""
    bins = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for chunk in (chunk for chunk in chunks if chunk.n_tokens):
        bins[chunk.bin_id].append(chunk)
        spans_by_doc[chunk.doc_id].append((chunk.start, chunk.n_tokens))
    for bin_chunks in bins.values():
        assert_contiguous(
            [(chunk.offset, chunk.n_tokens) for chunk in bin_chunks], config.capacity
        )
        assert (
            max(Counter(chunk.source for chunk in bin_chunks).values())
            <= config.per_source
        )
        assert len({chunk.cluster for chunk in bin_chunks}) == len(bin_chunks)
    for doc_id, size in doc_sizes.items():
        assert_contiguous(spans_by_doc[doc_id], size)
        assert len(spans_by_doc[doc_id]) == -(-size // config.capacity)
    assert sum(chunk.n_tokens for chunk in chunks) == sum(doc_sizes.values())
    return sum(doc_sizes.values()) / (len(bins) * config.capacity)


@pytest.mark.parametrize("per_source", [1, 3])
def test_best_fit_matches_brute_force(per_source):
    rng, bins, expected = random.Random(19), [], []
    chunks = [
        (rng.randint(1, 20), 1 << rng.randrange(4), 1 << rng.randrange(30))
        for _ in range(600)
    ]
    for size, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + size <= 50
            and sum(chunk[1] == source for chunk in bin_chunks) < per_source
            and all(chunk[2] != cluster for chunk in bin_chunks)
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert list(best_fit(chunks, PackingConfig(50, per_source))) == expected


def test_skewed_source_and_cluster_across_many_shards(spark):
    rng = random.Random(20)
    config = PackingConfig(capacity=100, per_source=2, shard_pieces=500)
    rows = [
        (
            n,
            rng.choice("aaabcdefg"),
            rng.choice([-1, n, n]),
            rng.choice([1, 100, rng.randint(1, 350)]),
        )
        for n in range(3000)
    ]
    chunks = pack_sequences(
        create_small_dataframe(spark, rows, DOCS_SCHEMA), config
    ).collect()
    validate_and_get_fill_ratio(chunks, {row[0]: row[3] for row in rows}, config)
    assert_same_rows(
        pack_sequences(
            create_small_dataframe(spark, rows[::-1], DOCS_SCHEMA).repartition(7),
            config,
        ),
        chunks,
    )


def test_sample_corpus(spark, larger_sample_dir):
    docs = read_table(spark, larger_sample_dir, "documents").collect()
    doc_sizes = {row.doc_id: len(row.text.encode().split()) for row in docs}
    assert (
        validate_and_get_fill_ratio(
            plans.packed_sequences(spark, larger_sample_dir).collect(),
            doc_sizes,
            PackingConfig(),
        )
        > 0.99
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "a", 1, None),
        (2, "a", 2, 0),
        *[(3, "a", 3, 4)] * 2,
        *[(None, None, None, 1)] * 3,
        (4, "b", 4, 20),
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS_SCHEMA),
        "bin_id",
        "copy",
        "key",
        "shard",
    )
    expected = [
        (None, None, 1, 0, 0, 0),
        (None, None, 2, 0, 0, 0),
        (0, 0, 4, 0, 0, 10),
        (1, 0, 4, 0, 10, 10),
        (2, 0, 3, 0, 0, 4),
        (3, 0, 3, 1, 0, 4),
        *[(2, 4 + copy, None, copy, 0, 1) for copy in range(3)],
    ]
    assert_same_rows(
        pack_sequences(docs, PackingConfig(capacity=10, per_source=2)).drop(
            "source", "cluster"
        ),
        expected,
    )


def test_empty_table(spark):
    assert pack_sequences(create_small_dataframe(spark, [], DOCS_SCHEMA)).isEmpty()
