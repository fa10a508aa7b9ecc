"""Test the edit distance threshold predicate against exact Levenshtein distances."""

import random

import duckdb
from pyspark.sql import functions as F

from ledgerloom.llm.edit_distance import within_edit_distance
from ledgerloom.sources.scratch import literal_table, stage
from tests.llm.support import random_words


def test_within_edit_distance_matches_levenshtein_around_threshold(spark):
    # Pair synthetic texts, some with a run of one repeated word, with copies edited within a single span.
    rng = random.Random(16)
    pairs = [("", ""), ("", "a" * 40), ("ab" * 200, "ab" * 230), ("a" * 90, "a" * 50)]
    for index in range(300):
        words = random_words(rng, rng.randint(2, 150))
        pos = rng.randint(0, len(words))
        text = " ".join(
            words[:pos]
            + random_words(rng, 1) * (80 if index % 3 == 0 else 0)
            + words[pos:]
        )
        start, stop = sorted(rng.sample(range(len(text) + 1), 2))
        edit_rate, edits = rng.choice([0.05, 0.2, 1]), rng.sample(
            ["z", "", "z{}", " {}"], rng.randint(1, 4)
        )
        edited = (
            rng.choice(edits).format(char) if rng.random() < edit_rate else char
            for char in text[start:stop]
        )
        pairs.append(
            rng.sample([text, text[:start] + "".join(edited) + text[stop:]], 2)
        )
    to_multibyte = str.maketrans("aez", "äж\U00020000")
    rows = []
    for pair in pairs:
        (distance,) = duckdb.execute("SELECT levenshtein($1, $2)", pair).fetchone()
        limits = {max(distance + offset, 0) for offset in (-20, -1, 0, 20)}
        rows += [
            (*(text.translate(to_multibyte) for text in pair), limit, distance <= limit)
            for limit in limits
        ]
    df = stage(
        literal_table(
            spark, rows, "text string, other string, allowed int, expected boolean"
        ),
        "pairs",
    )
    is_within_distance = within_edit_distance(
        F.col("text"), F.col("other"), F.col("allowed")
    )
    assert df.filter(~is_within_distance.eqNullSafe(F.col("expected"))).collect() == []
