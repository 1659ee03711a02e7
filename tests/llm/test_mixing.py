"""Tests for data mixing: token budgets, sibling-first shortfall redistribution, and seeded per-epoch sampling."""

import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest

from isotherm.llm import plans
from isotherm.llm.mixing import MixConfig, sample_mixture
from isotherm.llm.tables import read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

DOCS_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, n_tokens bigint"
)


def tokens_per_source(spark, available_tokens, config):
    """Return the sampled token count per source, using one-token documents so the counts equal the budgets."""
    leaves = [
        path.split("/")
        for path, n_tokens in available_tokens.items()
        for _ in range(n_tokens)
    ]
    docs = create_small_dataframe(
        spark, [(doc_id, *leaf, 1) for doc_id, leaf in enumerate(leaves)], DOCS_SCHEMA
    )
    return Counter(row.source for row in sample_mixture(docs, config).collect())


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    available_tokens = {
        "web/en/a": 10,
        "web/en/b": 900,
        "web/en/c": 900,
        "web/de/d": 25,
        "books/en/e": 900,
        "books/de/f": 900,
    }
    available_tokens |= {"code/en/g": 50, "spam/en/h": 900}
    weights = {
        "domain": {"web": 2, "spam": 0},
        "lang": {"en": 3, "books/en": 0.5},
        "source": {"b": 2},
    }
    # Code can supply only 100 of its 250 tokens, so web gets 600 and books 300. Within web, German supplies only 50 of
    # its 150, leaving 550 for English, of which source a can supply only 20.
    expected = {"a": 20, "b": 353, "c": 177, "d": 50, "e": 100, "f": 200, "g": 100}
    assert (
        tokens_per_source(
            spark, available_tokens, MixConfig(weights, total_tokens=1000)
        )
        == expected
    )


def test_equal_weight_sibling_budgets_sum_to_total(spark):
    available_tokens = {f"web/en/{name}": 50 for name in "abc"}
    assert tokens_per_source(
        spark, available_tokens, MixConfig({"source": {}}, total_tokens=100)
    ) == {"a": 33, "b": 34, "c": 33}


def test_samples_shortest_epoch_prefix_that_meets_each_leaf_budget(
    spark, no_broadcasts
):
    rng = random.Random(18)
    sources = ["hot"] * 900 + ["small"] * 40
    docs = create_small_dataframe(
        spark,
        [(n, "web", "en", name, rng.randint(1, 99)) for n, name in enumerate(sources)],
        DOCS_SCHEMA,
    )
    config = MixConfig({"source": {}}, corpus_share=99, max_epochs=3, seed=7)
    all_rows = sorted(
        sample_mixture(docs, config).collect(), key=lambda row: (row.epoch, row.draw)
    )
    assert Counter(row.epoch for row in all_rows) == dict.fromkeys(
        range(3), len(sources)
    )
    assert len({row.draw for row in all_rows}) == len(all_rows)

    expected = []
    for source in set(sources):
        source_rows = [row for row in all_rows if row.source == source]
        starts = accumulate((row.n_tokens for row in source_rows), initial=0)
        expected += [row for row, start in zip(source_rows, starts) if start < 5000]
    assert_same_rows(
        sample_mixture(docs.repartition(5), replace(config, total_tokens=10_000)),
        expected,
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (None, None, None, None, 5),
        (1, "web", "en", "a", 10**12),
        *[(2, "web", None, "b", 5)] * 2,
    ]
    invalid_rows = [
        (3, "web", "en", "a", None),
        (4, "web", "en", "a", 0),
        (5, "web", "en", "c", -1),
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, valid_rows + invalid_rows, DOCS_SCHEMA),
        "epoch",
        "row",
        "level_0",
    )
    mixed = sample_mixture(
        docs,
        MixConfig(
            {"domain": {"unknown": 9}, "lang": {}, "source": {}}, total_tokens=12
        ),
    )
    assert mixed.columns == [*docs.columns, "draw"]
    expected = [(*row, 0, "extra") for row in valid_rows] + [
        (*valid_rows[0], 1, "extra")
    ]
    assert_same_rows(mixed.select(*docs.columns[:7]), expected)


def test_empty_table(spark):
    assert sample_mixture(
        create_small_dataframe(spark, [], DOCS_SCHEMA), plans.TRAINING_MIX_CONFIG
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig({"source": {"a": -1}})


def test_sample_corpus(spark, larger_sample_dir):
    corpus_tokens = sum(
        len(row.text.encode().split())
        for row in read_table(spark, larger_sample_dir, "documents").collect()
    )
    tokens = dict(
        plans.training_mix(spark, larger_sample_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    for domain, weight in plans.TRAINING_MIX_CONFIG.weights["domain"].items():
        assert (
            1
            <= tokens[domain]
            / (weight * plans.TRAINING_MIX_CONFIG.corpus_share * corpus_tokens)
            < 1.25
        )
