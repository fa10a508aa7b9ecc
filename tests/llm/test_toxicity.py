"""Tests for toxicity scoring: held-out accuracy, toxic passages late in long documents, and edge cases."""

import random

import pytest

from ledgerloom.llm.queries import document_toxicity, read_corpus_table
from ledgerloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from ledgerloom.sources.scratch import literal_table
from tests.llm.support import collect_by_key, make_documents_df, random_words
from tests.support import records

# Synthetic insults used only for testing.
INSULTS = ["grubnark", "snivelwit", "blargoon", "fudgehog"]


def text(rng, num_words, is_toxic):
    words = random_words(rng, num_words)
    return " ".join(
        rng.choice(INSULTS) if is_toxic and index % 20 == 3 else word
        for index, word in enumerate(words)
    )


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(index, text(rng, 80, index % 5 == 0)) for index in range(200)] + [
        (200, None),
        (None, "kalo"),
    ]
    label_rows = [(index, int(index % 5 == 0)) for index in range(201)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        make_documents_df(spark, rows), labels(spark, label_rows)
    )


def test_held_out_accuracy(spark, large_dir):
    scores_df = document_toxicity(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    rows = records(scores_df.filter("held_out"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    toxic_preds, non_toxic_preds = (
        [row["predicted"] for row in rows if row["toxic"] == label] for label in (1, 0)
    )
    # About 5% of the sample documents labeled toxic are junk text that no longer contains an insult.
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) and sum(
        non_toxic_preds
    ) <= 0.01 * len(non_toxic_preds)


def test_handles_edge_case_rows_and_detects_toxic_suffix(spark, model):
    rng = random.Random(3)
    long_text = text(rng, 400_000, False)
    texts = [
        None,
        "",
        "123 ...",
        long_text,
        f"{long_text} {text(rng, 400, True)}",
        text(rng, 60, True).upper(),
    ]
    rows = [(index, value, "mine") for index, value in enumerate(texts)] + [
        (None, "kalo mi", None)
    ] * 2
    df = make_documents_df(spark, rows, "score string")
    scored_rows = collect_by_key(score_toxicity(df, model).drop("text"))
    assert [
        scored_rows[doc_id]["predicted"] for doc_id in (0, 1, 2, 3, 4, 5, None)
    ] == [0, 0, 0, 0, 1, 1, 0]
    assert [scored_rows[doc_id]["score"] for doc_id in range(3)] == [0, 0, 0]
    non_toxic_rows = drop_toxic(df, model).select("doc_id", "score").collect()
    assert (
        sorted(map(tuple, non_toxic_rows), key=str)
        == [(doc_id, "mine") for doc_id in range(4)] + [(None, None)] * 2
    )


@pytest.mark.parametrize(
    "marks", [[], [(1, 1)], [(1, 1), (2, 0)], [(1, 1), (3, 0)], [(8, 1), (9, 0)]]
)
def test_insufficient_training_data_gives_zero_scores(spark, marks):
    df = make_documents_df(spark, [(1, "kalo mi"), (2, "kalo mi"), (3, None)])
    model = train_toxicity_model(df, labels(spark, marks))
    assert {row.score for row in score_toxicity(df, model).collect()} == {0}


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
