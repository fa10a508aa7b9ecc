"""Test the Jaccard similarity join against reference SQL and a brute-force comparison of all document pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from ledgerloom.llm import jaccard
from ledgerloom.llm.jaccard import drop_near_duplicates, jaccard_components
from ledgerloom.llm.queries import similar_documents
from tests.llm.support import (
    replace_random_words,
    make_documents_df,
    connected_components,
    random_words,
    expected_rows_from_sql,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_jaccard_clusters(rows, width, threshold):
    def build_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    doc_shingles = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(valid_docs, 2)
        if len(left & right) >= threshold * len(left | right)
    ]
    components = connected_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in doc_shingles
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_same_rows(
        similar_documents(spark, sample_dir),
        expected_rows_from_sql(sample_dir, "similar_documents"),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "order_sample"), [(3, "0.9", 10_000), (5, "0.8", 0)]
)
def test_large_clusters_chains_and_incidental_overlaps(
    spark_at_scale, monkeypatch, width, threshold, order_sample
):
    monkeypatch.setattr(jaccard, "_ORDER_SAMPLE", order_sample)
    monkeypatch.setattr(jaccard, "_TILE_ENTRIES", 20_000)
    rng = random.Random(9)
    original = random_words(rng, 150)
    shared_prefix = random_words(rng, 100)
    chain = [random_words(rng, 120)]
    variant = replace_random_words(rng, original, 4)
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], rng.randint(1, 3)))
    texts = [
        replace_random_words(rng, source, rng.randint(0, 4))
        for source in (original, variant)
        for _ in range(80)
    ]
    texts += chain + [
        shared_prefix + random_words(rng, rng.randint(0, 25)) for _ in range(60)
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(rng.sample(texts, len(texts)))
    ]
    expected = brute_force_jaccard_clusters(rows, width, Fraction(threshold))
    assert 10 < len({component for _, _, component in expected}) < 200
    assert (
        Counter(
            jaccard_components(
                make_documents_df(spark_at_scale, rows), width, float(threshold)
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{index}" for index in range(count))

    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Hi there"),
        (6, "hi\tTHERE"),
        (7, "É"),
        (8, "é"),
        (None, "hi there"),
    ]
    rows += [
        (10, make_numbered_text("a", 12)),
        (11, make_numbered_text("a", 11)),
        (12, make_numbered_text("b", 11)),
        (13, make_numbered_text("b", 10)),
    ]
    rows += [
        (14, make_numbered_text("c", 300_000)),
        (15, make_numbered_text("c", 280_000)),
        (16, "é"),
        (16, "é"),
        (16, make_numbered_text("b", 10)),
    ]
    df = make_documents_df(
        spark, [(*row, 0, "mine") for row in rows], "id int, size string"
    )
    result = Counter(jaccard_components(df, 3, 0.9).collect())
    assert result == brute_force_jaccard_clusters(rows, 3, Fraction("0.9"))
    assert {(11, 9, 10), (12, 9, 12), (13, 8, 8), (15, 279_998, 14)} <= set(result)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (None, "a b"),
        (5, "y"),
        (5, "x"),
    ]
    result = drop_near_duplicates(
        make_documents_df(spark, [(*row, "mine") for row in rows], "place string")
    ).collect()
    assert Counter(result) == Counter(
        (*rows[index], "mine") for index in (1, 3, 4, 5, 6, 8)
    )


def test_empty_table(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []
