"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from isotherm.llm.pii import detect_pii, train_pii_model
from isotherm.llm.spans import format_spans
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import (
    find_validated_matches,
    listed,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"
ANNOTATED_SCHEMA = "text string, spans array<struct<start: bigint, end: bigint>>"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def proven_listing(text):
    return listed(find_validated_matches(text, REFERENCE_RULES), list(REFERENCE_RULES))


def make_annotated_examples(seed, count):
    """Generate texts with PII spans. One format is PII after "call" but not "order"; the rest need no context."""
    rng, rows = random.Random(seed), []
    templates = [
        ("call ", "###-###-####", True),
        ("order ", "###-###-####", False),
        ("", "(###) ###-####", True),
        ("", "someone# [at] example [dot] org", True),
        ("", "20##-01-1#", False),
        ("", "3.#######", False),
    ]
    for context, template, is_pii in rng.choices(templates, k=count):
        prefix, value = f"{random_text(rng, 5)} {context}", re.sub(
            "#", lambda _: rng.choice("0123456789"), template
        )
        spans = [{"start": len(prefix), "end": len(prefix + value)}] if is_pii else None
        rows.append((f"{prefix}{value} {random_text(rng, 5)}", spans))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        create_small_dataframe(
            spark, [*make_annotated_examples(6, 800), (None, None)], ANNOTATED_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_pii_model(
        create_small_dataframe(
            spark, make_annotated_examples(6, 9), ANNOTATED_SCHEMA
        ).limit(0)
    )


def test_held_out_texts_are_redacted_by_format_and_context(spark, model):
    held_out = make_annotated_examples(7, 300)
    docs = create_small_dataframe(
        spark, enumerate(text for text, _ in held_out), DOCS_SCHEMA
    )
    expected = [
        text[: spans[0]["start"]] + "#" + text[spans[0]["end"] :] if spans else text
        for text, spans in held_out
    ]
    assert_same_rows(
        detect_pii(docs, model, placeholder="#").drop("spans"), enumerate(expected)
    )


def test_validated_spans_match_reference_rules_without_training(spark, untrained):
    rng = random.Random(8)
    parts = [
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "a_b",
        "@",
        "x.org",
        "10.0",
        "255",
        "256",
        "007",
        *".. -+)\n😀é9",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{'0' * 30}1.2.3.4",
        "+4111111111111111",
    ]
    expected = list(map(proven_listing, texts))
    assert all(kind in "".join(expected) for kind in REFERENCE_RULES)
    result = detect_pii(
        create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA), untrained
    )
    assert_same_rows(
        result.select("doc_id", format_spans(F.col("spans"))), enumerate(expected)
    )


def test_edge_case_rows(spark, model):
    repeated_ips = "é 10.0.0.1, " * 10_000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "call +1 555-010-0199", "phone:5:20"),
        (3, "😀 a@example.org", "email:2:15"),
        (3, "😀 a@example.org", "email:2:15"),
        (4, "a" * 300_000, ""),
        (5, "a@" + "b." * 100_000, "email:0:200001"),
        (6, repeated_ips, proven_listing(repeated_ips)),
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, [case[:2] for case in cases], DOCS_SCHEMA),
        "key",
        "spans",
        "redacted",
    )
    result = detect_pii(docs, model)
    expected = [(doc_id, spans, text is None) for doc_id, text, spans in cases]
    assert_same_rows(
        result.select("doc_id", format_spans(F.col("spans")), F.isnull("redacted")),
        expected,
    )


def test_very_long_digit_sequences_are_not_flagged(spark, untrained):
    result = detect_pii(
        create_small_dataframe(
            spark, [(1, "+" + "1 " * 100_000), (2, "7" * 200_000)], DOCS_SCHEMA
        ),
        untrained,
    )
    assert collect_rows(result.select(F.size("spans"))) == [(0,), (0,)]


def test_empty_table_and_plan_has_no_python_udfs_or_shuffles(spark, model, tmp_path):
    result = detect_pii(spark.read.schema(DOCS_SCHEMA).parquet(str(tmp_path)), model)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    assert result.isEmpty()
