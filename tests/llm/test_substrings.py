"""Tests for substring deduplication against SQL and brute-force reference implementations."""

import random
from collections import Counter

import pytest

from ledgerloom.llm.queries import repeated_passages
from ledgerloom.llm.substrings import ReferenceBlock, remove_repeated_passages
from tests.llm.support import (
    replace_random_words,
    collect_by_key,
    make_documents_df,
    random_words,
    expected_rows_from_sql,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, deduplicated_text, len(words), len(removed_positions)


def assert_matches_brute_force(df, rows, window=13):
    result = remove_repeated_passages(df, window).collect()
    assert Counter(row[:4] for row in result) == Counter(
        brute_force_substring_dedup(rows, window)
    )
    assert all(
        sum(span.end - span.start for span in row.spans) == row.n_removed
        for row in result
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_same_rows(
        repeated_passages(spark, sample_dir),
        expected_rows_from_sql(sample_dir, "repeated_passages"),
    )


def test_finds_duplicate_across_factor_boundary():
    reference = ReferenceBlock(window=3)
    reference.extend({"a b c d", "d e f", "x a b"})
    assert list(reference.factors("a b c d e f g")) == [(0, 4), (3, 6)]


def test_ignores_matches_shorter_than_window(spark):
    words = [f"w{index}" for index in range(40)]
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(["x", *words[:12], "y", *words[20:33], "z"])),
    ]
    result = collect_by_key(remove_repeated_passages(make_documents_df(spark, rows)))
    assert (result[1]["spans"], result[2]["spans"]) == ([], [{"start": 14, "end": 27}])


@pytest.mark.parametrize(("window", "alphabet"), [(1, 500), (4, 9), (8, 3), (13, 2)])
def test_random_text_from_small_alphabet_matches_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    rows = [
        (
            doc_id,
            " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(90))),
        )
        for doc_id in range(80)
    ]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window)


@pytest.mark.parametrize("partitions", [2, 60])
def test_deduplicates_passage_shared_by_many_documents(spark_at_scale, partitions):
    rng = random.Random(5)
    passage = random_words(rng, 60)
    word_lists = (
        random_words(rng, 9)
        + replace_random_words(rng, passage, index % 2)
        + random_words(rng, 9)
        for index in range(300)
    )
    rows = [
        (index * 7 % 300 - 20, " ".join(words))
        for index, words in enumerate(word_lists)
    ]
    assert_matches_brute_force(
        make_documents_df(spark_at_scale, rows).repartition(partitions), rows
    )


def test_handles_edge_case_rows(spark_at_scale):
    rng = random.Random(6)
    text_a, text_b, long_text = (
        " ".join(random_words(rng, count)) for count in (30, 30, 400_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \r\n"),
        (None, text_a),
        (None, None),
        (4, f"{text_a} {text_a}"),
        (5, text_a),
        (5, text_a),
    ]
    rows += [
        (6, text_b),
        (6, f"x {text_b} {text_a}"),
        (7, long_text),
        (8, long_text[-500:]),
        (9, "a " * 5000),
        (10, "a\xa0b " + "a " * 13),
    ]
    assert_matches_brute_force(
        make_documents_df(
            spark_at_scale,
            [(*row, 0, "mine") for row in rows],
            "variant int, spans string",
        ),
        rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
