"""Test language identification: held-out accuracy, n-gram backoff against a Python reference, and edge cases."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.llm.language import identify_language, train_language_model
from ledgerloom.llm.queries import document_languages, read_corpus_table
from tests.llm.support import collect_by_key, make_documents_df, random_words
from tests.support import get_physical_plan, records

# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu sha", "bb": "ßü ør the sha ing"}
TEXTS = {
    lang: " ".join(random_words(random.Random(1), 300, syllables))
    for lang, syllables in SYLLABLES.items()
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in TEXTS.items()] * 2 + [
        (2, None, "cc"),
        (3, "zzz", None),
    ]
    return train_language_model(make_documents_df(spark, rows, "lang string"))


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = collect_by_key(read_corpus_table(spark, sample_dir, "documents"))
    predictions = records(document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(ground_truth) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_words_back_off_to_longest_known_ngrams(model):
    def extract_features(word, length):
        padded = f" {word} " if length > 1 else word
        return (
            [
                padded[start : start + length]
                for start in range(len(padded) - length + 1)
            ]
            if length
            else [word]
        )

    def compute_gains(word):
        for length in (0, 5, 4, 3, 2, 1):
            language_counts = [
                Counter(
                    ngram
                    for token in text.split()
                    for ngram in extract_features(token, length)
                )
                for text in TEXTS.values()
            ]
            if known := [
                ngram
                for ngram in extract_features(word, length)
                if any(counts[ngram] for counts in language_counts)
            ]:
                return [
                    sum(
                        7.5 + math.log10(counts[ngram] / counts.total())
                        for ngram in known
                        if counts[ngram]
                    )
                    / len(known)
                    for counts in language_counts
                ]
        return [0, 0]

    words = ["sha", "kalominushaka", "xthex", "xørx", "xßx", "日本"]
    assert model.word_gains(pa.array(words)).T.tolist() == [
        pytest.approx(compute_gains(word)) for word in words
    ]


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " 12 ... ́",
        "KALO, mi!",
        "日本語",
        "ka lo " * 50 + "the ør " * 400_000,
    ]
    rows = [(index, text, "mine", "also mine") for index, text in enumerate(texts)] + [
        (None, "ing", None, None)
    ] * 2
    result = identify_language(
        make_documents_df(spark, rows, "SCORE string, row string"), model
    )
    assert (
        result.columns == ["doc_id", "text", "score", "row", "lang_pred"]
        and result.count() == 8
    )
    actual = {
        key: (row["lang_pred"], round(row["score"], 2))
        for key, row in collect_by_key(result.drop("text")).items()
    }
    assert actual == {
        0: ("und", 0),
        1: ("und", 0),
        2: ("und", 0),
        3: ("aa", 1),
        4: ("aa", 0.5),
        5: ("bb", 1),
        None: ("bb", 1),
    }


def test_handles_empty_training_or_scoring_input(spark, model):
    empty_df = make_documents_df(spark, [], "lang string")
    assert identify_language(empty_df, model).collect() == []
    assert identify_language(
        make_documents_df(spark, [(1, "kalo")]), train_language_model(empty_df)
    ).first()[2:] == ("und", 0)


def test_scoring_does_not_shuffle(spark, sample_dir, model):
    assert "Exchange" not in get_physical_plan(
        identify_language(read_corpus_table(spark, sample_dir, "documents"), model)
    )
