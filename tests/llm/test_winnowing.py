"""Tests that winnowing matches the reference algorithm and meets its shared-passage detection guarantee."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from isotherm.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    fingerprint_similarity,
)
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import random_text, add_conflicting_columns, random_words
from tests.support import get_physical_plan, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"
SPARK_HASH_SEED = 42


def reference_winnowing(text, k, window):
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) >> k
        for word in text.split()
    ]
    word_hashes += [0] * (k - len(word_hashes)) * bool(word_hashes)
    kgram_hashes, rolling_hash = [], 0
    for i, incoming in enumerate(word_hashes):
        outgoing = word_hashes[i - k] if i >= k else 0
        rolling_hash = (rolling_hash ^ outgoing << k - 1) << 1 ^ incoming
        kgram_hashes += [rolling_hash] * (i >= k - 1)
    windows = (
        range(len(kgram_hashes))[start : start + window]
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda i: (kgram_hashes[i], -i))
        for positions in windows
        if positions
    }
    return [
        {"hash": kgram_hashes[i], "position": i} for i in sorted(selected_positions)
    ]


def compute_fingerprints(spark, texts, winnowing=Winnowing()):
    result = fingerprint_documents(
        create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA), winnowing
    )
    return [fingerprint for _, fingerprint in sorted(collect_rows(result))]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (3, 5), (2, 13)])
def test_matches_reference_rolling_hash_with_rightmost_minima(spark, k, window):
    rng = random.Random(9)
    texts = [random_text(rng, count) for count in (*range(20), 500, 60_000)]
    texts += ["same " * 40, "tick tock " * 30, " ".join(rng.choices("ab", k=300))]
    assert compute_fingerprints(spark, texts, Winnowing(k, window)) == [
        reference_winnowing(text, k, window) for text in texts
    ]


def test_always_detects_shared_twelve_word_passage_at_correct_offset(spark):
    rng = random.Random(10)
    cases = [
        (random_words(rng, 12), rng.randrange(40), rng.randrange(40))
        for _ in range(150)
    ]
    texts = [
        " ".join(random_words(rng, offset) + passage + random_words(rng, 20))
        for passage, *offsets in cases
        for offset in offsets
    ]
    fingerprints = iter(compute_fingerprints(spark, texts))
    for _, *passage_offsets in cases:
        left, right = (
            {
                (entry["hash"], entry["position"] - offset)
                for entry in next(fingerprints)
            }
            for offset in passage_offsets
        )
        assert any(0 <= position <= 7 for _, position in left & right)


def test_fingerprint_similarity(spark):
    rng = random.Random(11)
    text = random_text(rng, 600)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(600))
    cases = [
        (text, text.replace(" ", " \n"), 1.0),
        (text, random_text(rng, 600), 0.0),
        (text, f"{text} {random_text(rng, 600)}", pytest.approx(0.5, abs=0.05)),
        (cjk_text, cjk_text[3:], pytest.approx(1.0, abs=0.05)),
        (None, " ", 1.0),
        (None, "word", 0.0),
    ]
    pairs = create_small_dataframe(
        spark, [case[:2] for case in cases], "one string, other string"
    )
    similarities = pairs.select(
        fingerprint_similarity(*map(Winnowing().fingerprint, pairs.columns))
    )
    assert collect_rows(similarities) == [case[2:] for case in cases]


def test_edge_case_rows(spark):
    docs = create_small_dataframe(
        spark, [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a")], DOCS_SCHEMA
    )
    result = fingerprint_documents(
        add_conflicting_columns(docs, "fingerprint", "hash", "position")
    )
    assert collect_rows(result.select("doc_id", F.size("fingerprint"))) == [
        (1, 0),
        (2, 0),
        (None, 1),
        (3, 1),
        (3, 1),
    ]


def test_empty_table_and_plan_has_no_python_udfs_or_shuffles(spark, tmp_path):
    result = fingerprint_documents(
        spark.read.schema(DOCS_SCHEMA).parquet(str(tmp_path))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    assert result.isEmpty()
