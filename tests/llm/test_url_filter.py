"""Tests for URL filter rules and the fallback boosted-tree classifier. All hosts are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import plans
from isotherm.llm.boosting import BoostingConfig, fit_trees
from isotherm.llm.url_filter import (
    UrlRule,
    entropy,
    classify_urls,
    label_urls_by_rules,
    train_url_model,
)
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    add_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed, count):
    """Generate labelled URLs. Blocked URLs have a random hex host, many query parameters, or a low-reputation TLD."""
    rng, rows = random.Random(seed), []
    for block_reason in rng.choices(
        [None, None, None, "host", "parameters", "suffix"], k=count
    ):
        name = (
            f"{rng.getrandbits(64):x}"
            if block_reason == "host"
            else "".join(random_words(rng, 2))
        )
        n_parameters = (
            rng.randint(5, 8) if block_reason == "parameters" else rng.randint(0, 2)
        )
        query = "&".join(f"{word}=1" for word in random_words(rng, n_parameters))
        path = "/".join(random_words(rng, rng.randint(0, 4)))
        rows.append(
            (
                f"https://{name}.{'bad' if block_reason == 'suffix' else 'org'}/{path}?{query}",
                block_reason is not None,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_small_dataframe(
            spark,
            [*make_labelled_urls(12, 1500), (None, True), ("x", None)],
            LABELLED_SCHEMA,
        )
    )


def test_sample_pages(spark, larger_sample_dir):
    verdicts = plans.url_verdicts(spark, larger_sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts))
    classified = verdicts.where("verdict IN ('allow', 'block')")
    rule_verdicts = classified.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_corpus_sql(rule_verdicts, plans.RULED_URLS_SQL, larger_sample_dir)


def test_held_out_accuracy(spark, model, no_broadcasts):
    held_out = make_labelled_urls(13, 500)
    classified = classify_urls(
        create_small_dataframe(
            spark, enumerate(url for url, _ in held_out), PAGES_SCHEMA
        ),
        model,
    )
    is_correct = [
        (verdict == "block") == held_out[page_id][1]
        for page_id, verdict in collect_rows(classified.select("page_id", "verdict"))
    ]
    assert len(is_correct) == 500 and np.mean(is_correct) >= 0.98


def test_edge_case_rows_and_longest_rule_match(spark, model):
    cases = [
        (1, None, "", "", None),
        (2, "", "", "", None),
        (3, "example.com/en/", "", "", None),
        (4, "http://example.com", "example.com", "", None),
        (
            5,
            "http://Example.COM/en/É?x=/es/#y",
            "example.com",
            "/en/É",
            "example.com/en/",
        ),
        (
            6,
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        (7, "http://myexample.com/en/", "myexample.com", "/en/", "com/"),
        (8, "http://É.net/ES/", "É.net", "/ES/", None),
        (9, "x?to=ftp://net/fr/a://b", "net", "/fr/a://b", "net/fr/"),
        (None, "http://a.com/" + "x1/" * 50_000, "a.com", "/" + "x1/" * 50_000, "com/"),
        *[(10, "://com/\n", "com", "/\n", "com/")] * 2,
    ]
    pages = add_conflicting_columns(
        create_small_dataframe(spark, [case[:2] for case in cases], PAGES_SCHEMA),
        "host",
        "rule",
        "key",
    )
    classified = collect_rows(classify_urls(pages, model, plans.URL_RULES))
    assert_same_rows(
        [row[:4] for row in classified],
        [(page_id, *rest) for page_id, _, *rest in cases],
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in plans.URL_RULES}
    assert all(
        verdict == verdict_by_rule.get(rule, "block" if score > 0.5 else "allow")
        for *_, rule, verdict, score in classified
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/ab")]
    assert (
        label_urls_by_rules(
            create_small_dataframe(spark, [(1, "http://a.org/abc")], PAGES_SCHEMA),
            rules,
        )
        .first()
        .blocked
    )


def test_empty_tables(spark):
    untrained = train_url_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    assert classify_urls(
        create_small_dataframe(spark, [], PAGES_SCHEMA), untrained
    ).isEmpty()
    assert classify_urls(
        create_small_dataframe(spark, [(1, "http://a.org/")], PAGES_SCHEMA), untrained
    ).first()[-2:] == ("allow", 0.5)


def test_entropy(spark):
    texts = create_small_dataframe(
        spark, [("",), ("aaa",), ("ab😀😀",), ("abcdefgh",)], "text string"
    )
    assert_same_rows(
        texts.select(entropy(F.col("text"))), [(0.0,), (0.0,), (1.5,), (3.0,)]
    )


def test_trees_learn_feature_interaction_and_sampling_is_partition_independent(spark):
    points = np.random.default_rng(14).random((3000, 3)).round(1).tolist()
    rows = [
        (point, point[0] > 0.65 if point[1] > 0.35 else point[0] < 0.25)
        for point in points
    ]
    examples = create_small_dataframe(
        spark, rows, "features array<double>, label boolean"
    )
    examples = examples.withColumn("draw", F.xxhash64("features"))
    trees = fit_trees(examples, BoostingConfig(max_examples=1000))
    assert trees == fit_trees(
        examples.repartition(7), BoostingConfig(max_examples=1000)
    )
    assert examples.where(
        (trees.margin(F.col("features")) > 0) != F.col("label")
    ).isEmpty()
