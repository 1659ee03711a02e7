"""Per-stage and end-to-end tests for the corpus pipeline. All insults and credentials are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from isotherm.llm.tables import SCHEMAS, read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import (
    random_text,
    make_toxicity_examples,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, snapshot_files

STORY = random_text(random.Random(21), 200)
LONG_STORY = random_text(random.Random(22), 60_000)
LABELLED_EXAMPLES = make_toxicity_examples(23, 400)


def make_document(doc_id, text, lang="en", source="src0"):
    return doc_id, text, lang, source, None if text is None else len(text)


BLANK_DOCS = [
    make_document(1001, None, None, None),
    make_document(1002, ""),
    make_document(1003, " "),
]
ORIGINAL = make_document(1004, STORY)
UNNAMED = make_document(None, "a text without an id")
DUPLICATE_DOCS = [
    ORIGINAL,
    make_document(1005, STORY, "de"),
    make_document(1006, f"{STORY} more"),
    make_document(None, STORY),
]
LONG = make_document(1007, LONG_STORY, source="src1")
SAME_ID = make_document(1004, "another text under a used id")
LEAK = make_document(1008, "é token = madeUpValue1 end", "fr", "src9")
RUDE = make_document(1009, "snorkwit, zonkhead, crudlump")
EDGE_CASE_DOCS = [
    *BLANK_DOCS,
    ORIGINAL,
    UNNAMED,
    *DUPLICATE_DOCS,
    LONG,
    SAME_ID,
    LEAK,
    RUDE,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    documents = [
        make_document(n, text, source=f"src{n % 12}")
        for n, (text, _) in enumerate(LABELLED_EXAMPLES)
    ] + EDGE_CASE_DOCS
    labels = [(n, 1, toxic) for n, (_, toxic) in enumerate(LABELLED_EXAMPLES)]
    for name, rows in (("documents", documents), ("labels", labels)):
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.fixture
def apply_to_odd_rows(spark, corpus_dir):
    docs = create_small_dataframe(spark, EDGE_CASE_DOCS, SCHEMAS["documents"])
    docs_with_conflicts = add_conflicting_columns(
        docs, "score", "rank", "secrets", "domain", "n_tokens", "epoch", "cluster"
    )
    return lambda stage: stage(spark, docs_with_conflicts, corpus_dir)


def test_drops_only_toxic_documents(apply_to_odd_rows):
    assert_same_rows(apply_to_odd_rows(corpus_pipeline.drop_toxic), EDGE_CASE_DOCS[:-1])


def test_deduplication_keeps_one_document_per_cluster(apply_to_odd_rows):
    expected = [*BLANK_DOCS, ORIGINAL, UNNAMED, LONG, SAME_ID, LEAK, RUDE]
    assert_same_rows(apply_to_odd_rows(corpus_pipeline.drop_near_duplicates), expected)


def test_only_secrets_are_redacted(apply_to_odd_rows):
    expected = [
        make_document(1008, "é [REDACTED] end", "fr", "src9") if row == LEAK else row
        for row in EDGE_CASE_DOCS
    ]
    assert_same_rows(apply_to_odd_rows(corpus_pipeline.redact_secrets), expected)


def test_mixing_returns_whole_documents_at_most_twice(apply_to_odd_rows):
    row_counts = Counter(collect_rows(apply_to_odd_rows(corpus_pipeline.mix_sources)))
    assert row_counts == Counter(
        2 * [row for row in EDGE_CASE_DOCS if row not in [*BLANK_DOCS, LONG]] + [LONG]
    )


def test_packing_preserves_token_counts(apply_to_odd_rows):
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_DOCS:
        expected[doc_id] += len((text or "").split())
    chunks = apply_to_odd_rows(corpus_pipeline.pack_sequences)
    assert_same_rows(chunks.groupBy("doc_id").sum("n_tokens"), expected.items())


def test_empty_table(spark, corpus_dir):
    docs = empty = create_small_dataframe(spark, [], SCHEMAS["documents"])
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == empty.dtypes
        docs = stage(spark, empty, corpus_dir)
        assert docs.isEmpty()


def test_end_to_end(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    packed_ids = {chunk.doc_id for chunk in chunks}
    toxic_ids = {n for n, (_, label) in enumerate(LABELLED_EXAMPLES) if label}
    assert packed_ids <= {
        row.doc_id for row in read_table(spark, corpus_dir, "documents").collect()
    }
    assert len(packed_ids) > 200 and not packed_ids & {*toxic_ids, 1005, 1006, 1009}
    redacted_chunks = [chunk for chunk in chunks if chunk.doc_id == 1008]
    assert [chunk.n_tokens for chunk in redacted_chunks] == [3, 3] and redacted_chunks[
        0
    ].bin_id != redacted_chunks[1].bin_id


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def run_with_filter(condition):
        predicates = {"french": "lang = 'fr'", "checked": condition}
        stages = [
            (name, lambda _, docs, __, predicate=predicate: docs.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    with pytest.raises(Exception, match="stopped while writing"):
        run_with_filter("raise_error('stopped while writing') IS NULL")
    completed_files = snapshot_files(tmp_path / "french")
    assert completed_files and not (tmp_path / "checked").exists()
    assert_same_rows(run_with_filter("true"), [LEAK])
    assert snapshot_files(tmp_path / "french") == completed_files
    with pytest.raises(FileExistsError, match="begun for"):
        corpus_pipeline.run(spark, f"{corpus_dir}-other", str(tmp_path))


def test_rejects_stage_output_not_written_by_pipeline(spark, corpus_dir, tmp_path):
    (tmp_path / "secrets").mkdir()
    with pytest.raises(FileExistsError, match="did not write"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
