"""Tests for toxicity scoring based on compression distance. All insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from isotherm.llm import plans
from isotherm.llm.tables import read_table
from isotherm.llm.toxicity import (
    DictionaryTrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import (
    random_text,
    make_toxicity_examples,
    add_conflicting_columns,
)
from tests.support import collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"
LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    return create_small_dataframe(
        spark,
        [*make_toxicity_examples(15, 600), (None, 0), ("unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(examples, DictionaryTrainingConfig(max_documents=500))


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            collect_rows(
                score_toxicity(
                    create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA), model
                )
            )
        )
    ]


def test_held_out_accuracy(spark, model):
    texts, labels = zip(*make_toxicity_examples(16, 400))
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.3) == labels) >= 0.98
    )


def test_duplicates_and_partitioning_do_not_change_the_model(examples, model):
    duplicated = (
        examples.union(examples).union(examples.filter("toxic = 1")).repartition(7)
    )
    assert (
        train_toxicity_model(
            add_conflicting_columns(duplicated, "fold"),
            DictionaryTrainingConfig(max_documents=500),
        )
        == model
    )


def test_detects_toxic_passage_in_long_text_regardless_of_position_or_case(
    spark, model
):
    clean_text = random_text(random.Random(17), 50_000)
    passage = "you SNORKWIT, you blathering-crudlump! zonkhead"
    clean_score, *toxic_scores = score_texts(
        spark, model, [clean_text, f"{clean_text} {passage}", f"{passage} {clean_text}"]
    )
    assert clean_score < 0.3 <= min(toxic_scores)


def test_learns_stem_from_three_documents_but_ignores_line_repeated_in_one(spark):
    rng = random.Random(18)

    def make_rare_insult_text():
        return " ".join(
            f"{random_text(rng, 20)} grozzl{random_text(rng, 1)}" for _ in range(3)
        )

    rare_examples = [(make_rare_insult_text(), 1) for _ in range(3)]
    signature_example = ("snorkwit " + "Kindly, Quentin. " * 50, 1)
    trained = train_toxicity_model(
        create_small_dataframe(
            spark,
            [*make_toxicity_examples(19, 200), *rare_examples, signature_example],
            LABELLED_SCHEMA,
        )
    )
    unseen_score, signature_score = score_texts(
        spark, trained, [make_rare_insult_text(), "Kindly, Quentin. " * 50]
    )
    assert signature_score < 0.3 <= unseen_score


def test_edge_case_rows(spark, model):
    docs = create_small_dataframe(
        spark,
        [(1, None), (2, ""), (None, "😀\0"), (3, "ba de"), (3, "ba de")],
        DOCS_SCHEMA,
    )
    doc_ids, scores = zip(
        *collect_rows(score_toxicity(add_conflicting_columns(docs, "score"), model))
    )
    assert doc_ids == (1, 2, None, 3, 3)
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.3


@pytest.mark.parametrize("rows", [[], [("", 0), ("only ordinary text", 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, rows):
    untrained = train_toxicity_model(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    )
    assert score_texts(spark, untrained, ["snorkwit"]) == [pytest.approx(0)]
    assert score_texts(spark, untrained, []) == []


def test_sample_corpus(spark, larger_sample_dir):
    scored = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            plans.toxicity_scores(spark, larger_sample_dir)
        )
    }
    assert len(scored) == read_table(spark, larger_sample_dir, "documents").count()
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.3)
    labels = collect_rows(
        read_table(spark, larger_sample_dir, "labels").select("doc_id", "toxic")
    )
    toxic, predicted = np.array(
        [(label, scored[doc_id][2]) for doc_id, label in labels if scored[doc_id][0]]
    ).T
    assert predicted[toxic == 1].mean() >= 0.7 and predicted[toxic == 0].mean() <= 0.03
