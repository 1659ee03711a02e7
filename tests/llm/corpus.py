"""Synthetic text generators and pure-Python reference implementations for testing the operators."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import SCHEMAS
from tests.support import assert_same_rows

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ün é".split()
_INSULTS = ["snorkwit", "crudlump", "zonkhead", "blathering", "yuck"]
_rng = random.Random(0)
VOCABULARY = sorted(
    {"".join(_rng.choices(_SYLLABLES, k=_rng.randint(1, 4))) for _ in range(600)}
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def make_toxicity_examples(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate ``(text, label)`` pairs. About one in five is toxic and contains a few synthetic insults."""
    rng, rows = random.Random(seed), []
    for is_toxic in rng.choices([0, 0, 0, 0, 1], k=count):
        words = random_words(rng, rng.randint(20, 200)) + rng.choices(
            _INSULTS, k=is_toxic * rng.randint(1, 4)
        )
        rows.append((" ".join(rng.sample(words, len(words))), is_toxic))
    return rows


def assert_matches_corpus_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, and one whose name needs quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "odd.name"))
    )


def listed(spans: Sequence[tuple[str, int, int]], kinds: Sequence[str]) -> str:
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)


def find_validated_matches(
    text: str | None, rules: dict[str, tuple[str, Callable]]
) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def brute_force_components(
    keys: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int, int]]:
    """Return ``(key, min key in its connected component, degree)`` for each node by testing every pair of indices."""
    neighbours = [set() for _ in keys]
    for i, j in combinations(range(len(keys)), 2):
        if has_edge(i, j):
            neighbours[i].add(j)
            neighbours[j].add(i)
    component_ids = {}
    for start in sorted(range(len(keys)), key=keys.__getitem__):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, keys[start])
            frontier = (
                set().union(*(neighbours[node] for node in frontier))
                - component_ids.keys()
            )
    return [
        (key, component_ids[node], len(neighbours[node]))
        for node, key in enumerate(keys)
    ]
