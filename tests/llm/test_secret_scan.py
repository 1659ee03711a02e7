"""Tests for incremental secret scanning with ``SecretLedger``. All credentials are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from isotherm.llm import plans
from isotherm.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from isotherm.llm.spans import format_spans, redact
from isotherm.llm.tables import read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import find_validated_matches, listed, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"
HISTORY_SCHEMA = "path string, revision int, content string"
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def base_listing(text):
    return listed(find_validated_matches(text, REFERENCE_RULES), list(REFERENCE_RULES))


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path))


def test_sample_corpus(spark, larger_sample_dir):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, larger_sample_dir, "documents").select("doc_id", "text")
    ):
        spans = base_listing(text)
        expected.append(
            (
                doc_id,
                *map(spans.count, REFERENCE_RULES),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(plans.secret_findings(spark, larger_sample_dir), expected)


def test_base_rules_on_random_and_very_long_texts(spark, tmp_path, no_broadcasts):
    rng = random.Random(5)
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "abcd",
        "😀",
        "é",
        "AKIA",
        ACCESS,
        HEX[:16],
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        f"😀 {HEX} " * 20_000,
        "a" * 500_000,
        "token=token:abcdefghi",
        "secret=1234567",
        "secret=12345678",
    ]
    scanned = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(
        create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
    )
    assert_same_rows(
        scanned.select("doc_id", format_spans(F.col("secrets"))),
        enumerate(map(base_listing, texts)),
    )


def test_redacts_known_secret_formats_and_merges_overlapping_spans(spark, ledger):
    expected = {
        "a\n-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nb": "a\n#\nb",
        f"😀 ghp_{'madeUp' * 6}, é": "😀 #, é",
        "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0x.bWFkZXVwc2ln": "#",
        "Authorization: Bearer made.up.value.0123456789": "Authorization: #",
        "postgres://someone:madeup@db.example.org/x": "postgres://#@db.example.org/x",
        f"\ufefftoken = '{HEX}'\ufeff{ACCESS}\ufeff": "\ufeff#'\ufeff#\ufeff",
        "The password is long: see https://example.org:8080/a": "The password is long: see https://example.org:8080/a",
    }
    scanned = ledger.scan(
        create_small_dataframe(spark, enumerate(expected), DOCS_SCHEMA)
    )
    assert_same_rows(
        scanned.select("text", redact(F.col("text"), F.col("secrets"), "#")),
        expected.items(),
    )


def test_scans_only_new_content_rule_pairs(spark, tmp_path):
    def scan(revisions, rules):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        scanned = ledger.scan(
            create_small_dataframe(spark, revisions, HISTORY_SCHEMA),
            ["path", "revision"],
            "content",
        )
        findings = scanned.select("path", "revision", format_spans(F.col("secrets")))
        return (
            sorted(collect_rows(findings)),
            ledger.entries().select(F.explode("rules")).count(),
        )

    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    short_pin_rule = SecretRule("pin", "pin [0-9]{2}")
    history = [
        ("a", 1, f"{HEX} pin 1234"),
        ("a", 2, "clean"),
        ("b", 1, f"{HEX} pin 1234"),
    ]
    expected = [
        ("a", 1, "hex:0:32,pin:33:41"),
        ("a", 2, ""),
        ("b", 1, "hex:0:32,pin:33:41"),
    ]
    assert scan(history, [*BASE_RULES, pin_rule]) == (expected, 2 * 4)

    history += [("b", 2, "pin 9999"), ("c", 1, "clean")]
    assert scan(history, [*BASE_RULES, pin_rule]) == (
        [*expected, ("b", 2, "pin:0:8"), ("c", 1, "")],
        3 * 4,
    )

    rescanned, n_pairs = scan(history, [*BASE_RULES, short_pin_rule])
    assert [spans for *_, spans in rescanned] == [
        "hex:0:32,pin:33:39",
        "",
        "hex:0:32,pin:33:39",
        "pin:0:6",
        "",
    ]
    assert n_pairs == 3 * 5


def test_edge_case_rows(spark, ledger):
    rows = [
        (1, None, ""),
        (2, "", ""),
        *[(3, HEX, "hex:0:32")] * 2,
        (3, "x", ""),
        (None, HEX, "hex:0:32"),
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, [row[:2] for row in rows], DOCS_SCHEMA),
        "blob",
        "version",
        "secrets",
    )
    scanned = ledger.scan(docs)
    assert scanned.columns == docs.columns
    result = scanned.select("doc_id", "text", format_spans(F.col("secrets")), "blob")
    assert_same_rows(result, [(*row, "extra") for row in rows])


def test_empty_table(spark, ledger):
    assert ledger.scan(create_small_dataframe(spark, [], DOCS_SCHEMA)).isEmpty()
