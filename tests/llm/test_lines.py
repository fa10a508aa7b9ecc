"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations, product

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import edit_candidates
from ledgerloom.llm.lines import (
    LineMatchConfig,
    fingerprint_lines,
    remove_similar_lines,
)
from ledgerloom.llm.queries import deduplicated_lines, read_corpus_table
from ledgerloom.sources.scratch import literal_table, stage
from tests.llm.support import (
    replace_random_words,
    collect_by_key,
    make_documents_df,
    incompressible_texts,
    lines_with_edited_copies,
    connected_components,
    random_words,
)
from tests.support import (
    track_cpu_nanoseconds,
    get_codegen_method_sizes,
    get_physical_plan,
    records,
    track_output_rows,
    track_shuffle_bytes,
)


def normal(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def brute_force_deduplicated_indices(lines, min_similarity):
    """Return the first index in each connected component of ASCII lines, using only edit similarity."""
    query = """
        WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS id)
        SELECT a.id, b.id FROM lines a JOIN lines b ON a.id < b.id
        WHERE 1 - levenshtein(a.line, b.line) / greatest(len(a.line), len(b.line)) >= $2
    """
    edges = duckdb.execute(query, [lines, min_similarity - 1e-12]).fetchall()
    return sorted(set(connected_components(range(len(lines)), edges).values()))


def candidate_batches(spark, lines):
    """Return the candidate index pairs in each batch at a similarity threshold of 0.85."""
    rows = [(index, index, line, len(line)) for index, line in enumerate(lines)]
    df = literal_table(spark, rows, "id long, family long, normal string, length int")
    batches = []
    edit_candidates.find_candidate_pairs(
        df,
        lambda length: F.floor(length * 15 / 100),
        lambda pairs_df: batches.append(pairs_df.collect()),
    )
    return [{tuple(sorted(pair)) for pair in batch} for batch in batches]


def test_simhash_is_bitwise_majority_of_distinct_word_hashes(spark):
    words = ["kalo", "mi", "nupe", "rasi"]
    hashes = (
        spark.range(1)
        .select(
            *(F.xxhash64(F.lit(text)) for text in [*words, "kalo mi kalo nupe rasi"])
        )
        .first()
    )
    votes = [
        2 * sum(value >> bit & 1 for value in hashes[:4]) + (hashes[4] >> bit & 1)
        for bit in range(64)
    ]
    fingerprint = fingerprint_lines(
        make_documents_df(spark, [(1, "Kalo, mi  KALO nupe-rasi!")])
    ).first()
    assert fingerprint.simhash % 2**64 == sum(
        1 << bit for bit in range(64) if votes[bit] > 4
    )


@pytest.mark.parametrize(
    "matching", [LineMatchConfig(), LineMatchConfig(blocks=6, max_distance=3)]
)
def test_hashes_within_max_hamming_distance_share_a_blocking_key(matching):
    masks = matching.masks()
    for flipped_bits in combinations(range(64), matching.max_distance):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(
    "matching", [LineMatchConfig(), LineMatchConfig(0.9, blocks=8, max_distance=7)]
)
def test_deduplication_matches_brute_force(spark_at_scale, matching):
    rng, lines = random.Random(7), []
    for _ in range(6):
        words = random_words(rng, 50)
        lines += [rng.sample(words, len(words))]
        for _ in range(20):
            lines += [
                words := replace_random_words(rng, words, 1),
                replace_random_words(rng, words, 1),
            ]
    lines = [" ".join(words) for words in rng.choices(lines, k=300)]
    df = make_documents_df(
        spark_at_scale,
        [(doc_id, "\n".join(lines[5 * doc_id :][:5])) for doc_id in range(60)],
    )
    expected_indices = brute_force_deduplicated_indices(lines, matching.min_similarity)
    result = remove_similar_lines(df, matching).orderBy("doc_id").collect()
    assert [line for row in result for line in row.text.splitlines()] == [
        lines[index] for index in expected_indices
    ]
    assert len(expected_indices) < 0.8 * len(set(lines))


@pytest.mark.parametrize("percent", [15, 40])
def test_all_edit_types_match_only_within_threshold(
    spark_at_scale, monkeypatch, percent
):
    monkeypatch.setattr(edit_candidates, "TILE_CHARACTERS", 4000)
    # Pair each synthetic line with a copy edited at evenly spaced, leading, or random positions.
    rng, lines = random.Random(9), []
    for length, edit, extra_edits in product(
        (7, 13, 20, 41, 80, 200), ("z", "", "z{}"), (0, 1)
    ):
        edit_count = length * percent // 100 + extra_edits
        evenly_spaced = [index * length // edit_count for index in range(edit_count)]
        for positions in (
            evenly_spaced,
            range(edit_count),
            rng.sample(range(length), edit_count),
        ):
            line = "".join(random_words(rng, length))[:length]
            lines += [
                line,
                "".join(
                    edit.format(char) if pos in positions else char
                    for pos, char in enumerate(line)
                ),
            ]
    matching = LineMatchConfig(1 - percent / 100)
    result = remove_similar_lines(
        make_documents_df(spark_at_scale, enumerate(lines)), matching
    )
    retained_ids = sorted(row.doc_id for row in result.collect() if row.text)
    assert retained_ids == brute_force_deduplicated_indices(
        lines, matching.min_similarity
    )


def test_candidate_search_bounds_peak_shuffle_size(spark_at_scale, monkeypatch):
    monkeypatch.setattr(edit_candidates, "TILE_CHARACTERS", 6000)
    originals, copies = lines_with_edited_copies(400)
    df = make_documents_df(spark_at_scale, enumerate(originals + copies))
    with track_shuffle_bytes(spark_at_scale) as shuffle_bytes:
        result = remove_similar_lines(df).collect()
    assert sorted(row.text for row in result if row.text) == sorted(originals)
    assert 0 < max(shuffle_bytes) < 4 * sum(map(len, originals + copies))


def test_tiling_and_repeated_words_do_not_inflate_seed_count(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(edit_candidates, "TILE_CHARACTERS", 12_000)
    originals, copies = lines_with_edited_copies(400)
    # Synthetic lines of one repeated word; the first is too short to match the others.
    repetitive_lines = [" ".join(["of"] * count) for count in (5, 1000, 1010, 1020)]
    with track_output_rows(spark_at_scale) as row_counts:
        result = remove_similar_lines(
            make_documents_df(
                spark_at_scale, enumerate(originals + copies + repetitive_lines)
            )
        ).collect()
    assert sorted(row.text for row in result if row.text) == sorted(
        originals + repetitive_lines[:2]
    )
    assert (
        0 < sum(row_counts) < 25 * sum(map(len, originals + copies + repetitive_lines))
    )


@pytest.mark.parametrize(
    ("percent", "tile_characters"), [(15, 1500), (15, 10**6), (5, 3000), (45, 10_000)]
)
def test_candidate_search_has_full_recall_across_tile_sizes(
    spark_at_scale, monkeypatch, percent, tile_characters
):
    monkeypatch.setattr(edit_candidates, "TILE_CHARACTERS", tile_characters)
    monkeypatch.setattr(edit_candidates, "_MOST_HASH_PARTS", 2)
    monkeypatch.setattr(edit_candidates, "_SMALLEST_WAVE", 1000)
    # Pair synthetic lines, some of one repeated word, with copies edited within one range of positions.
    rng, lines = random.Random(14), []
    for index in range(600):
        length = rng.randint(7, 200)
        line = "".join(
            random_words(rng, 1) * length
            if index % 5 == 0
            else random_words(rng, length)
        )[:length]
        edit_count = length * percent // 100
        start = rng.randint(0, length - edit_count)
        edit_range = rng.choice(
            [
                range(start, length),
                range(start + edit_count),
                range(0, length, 100 // percent),
            ]
        )
        positions, edits = rng.sample(edit_range, edit_count), rng.sample(
            ["z", "", "z{}"], rng.randint(1, 3)
        )
        edited = (
            rng.choice(edits).format(char) if pos in positions else char
            for pos, char in enumerate(line)
        )
        lines += [line, "".join(edited)]
    query = """
        WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS id)
        SELECT a.id, b.id FROM lines a JOIN lines b ON a.id < b.id
        WHERE CASE WHEN 100 * abs(len(a.line) - len(b.line)) <= $2 * greatest(len(a.line), len(b.line))
            THEN 100 * levenshtein(a.line, b.line) <= $2 * greatest(len(a.line), len(b.line)) END
    """
    expected_pairs = set(duckdb.execute(query, [lines, percent]).fetchall())
    to_multibyte = str.maketrans("aez", "äéж")
    rows = [
        (index, index, line.translate(to_multibyte), len(line))
        for index, line in enumerate(lines)
    ]
    df = literal_table(
        spark_at_scale, rows, "id long, family long, normal string, length int"
    )
    candidates = []
    edit_candidates.find_candidate_pairs(
        df,
        lambda length: F.floor(length * percent / 100),
        lambda pairs_df: candidates.extend(pairs_df.collect()),
    )
    assert len(expected_pairs) >= 600
    missed_pairs = expected_pairs - {tuple(sorted(pair)) for pair in candidates}
    assert not [pair for pair in missed_pairs if lines[pair[0]] != lines[pair[1]]]


def test_seed_match_followed_by_too_many_edits_is_pruned(spark):
    # The second synthetic line only has a prefix similar to the first; the third is an edited copy of the first.
    rng = random.Random(15)
    line, unrelated = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=200)) for _ in range(2)
    )
    prefix_match = line[:9] + "zzz" + line[12:15] + "zzz" + line[18:30] + unrelated[30:]
    assert candidate_batches(spark, [line, prefix_match, "z" * 30 + line[30:]]) == [
        {(0, 2)}
    ]


def test_candidate_search_codegen_stays_within_jit_method_limit(spark, monkeypatch):
    session, method_sizes = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")

    def spy_stage(df, label):
        method_sizes.extend(get_codegen_method_sizes(df))
        return stage(df, label)

    monkeypatch.setattr(edit_candidates, "stage_and_release", spy_stage)
    originals, copies = lines_with_edited_copies(1)
    assert candidate_batches(session, originals + copies) == [{(0, 1)}]
    assert 0 < max(method_sizes) <= 8000


def test_search_batch_runs_without_aqe_after_garbage_collection(spark, monkeypatch):
    jvm = spark._jvm
    original_conf = spark.conf.getAll
    batch_states = []
    sentinel = jvm.Object()
    weak_ref = jvm.java.lang.ref.WeakReference(sentinel)
    # Like the plan of a completed batch, the sentinel survives a GC cycle before it is released.
    jvm.System.gc()
    spark.sparkContext._gateway._gateway_client.garbage_collect_object(
        sentinel._target_id, False
    )

    def spy_stage(df, label):
        if label == "matches":
            batch_states.append(
                {
                    "replanned": "AdaptiveSparkPlan" in get_physical_plan(df),
                    "freed": weak_ref.refersTo(None),
                }
            )
        return stage(df, label)

    monkeypatch.setattr(edit_candidates, "stage_and_release", spy_stage)
    originals, copies = lines_with_edited_copies(1)
    assert candidate_batches(spark, originals + copies) == [{(0, 1)}]
    assert batch_states == [{"replanned": False, "freed": True}]
    assert spark.conf.get("spark.sql.adaptive.enabled") == original_conf.get(
        "spark.sql.adaptive.enabled", "true"
    )


def test_candidate_batch_size_is_well_below_corpus_size(spark_at_scale, monkeypatch):
    monkeypatch.setattr(edit_candidates, "TILE_CHARACTERS", 40_000)
    monkeypatch.setattr(edit_candidates, "_SMALLEST_WAVE", 1)
    originals, copies = lines_with_edited_copies(100)
    batches = candidate_batches(spark_at_scale, originals + copies)
    assert set().union(*batches) >= {(index, index + 100) for index in range(100)}
    assert 2 * max(map(len, batches)) <= 0.75 * len(originals + copies)


def test_no_step_shuffles_texts_more_than_twice(spark_at_scale):
    texts = incompressible_texts(60)
    df = stage(make_documents_df(spark_at_scale, enumerate(texts)), "documents")
    with track_shuffle_bytes(spark_at_scale) as shuffle_bytes:
        result = remove_similar_lines(df).collect()
    assert [row.text for row in sorted(result)] == texts
    assert 0 < max(shuffle_bytes) < 2.5 * sum(map(len, texts))


def test_edit_distance_counts_unicode_code_points(spark):
    # A synthetic line of 40 letters outside the Basic Multilingual Plane, and copies with six and seven substitutions.
    line = "".join(chr(0x20000 + offset) for offset in range(40))
    result = remove_similar_lines(
        make_documents_df(
            spark, enumerate([line, "é" * 6 + line[6:], line[:-7] + "a" * 7])
        )
    )
    assert [row.n_removed for row in result.orderBy("doc_id").collect()] == [0, 1, 0]


def test_long_near_duplicate_with_shifted_words_avoids_quadratic_time(spark):
    # A synthetic line of about 200,000 characters, and a copy with every thousandth word deleted.
    words = random_words(random.Random(17), 33_001)
    line = " ".join(words)
    copy = " ".join(word for pos, word in enumerate(words) if pos % 1000)
    with track_cpu_nanoseconds(spark) as cpu_times_ns:
        result = remove_similar_lines(
            make_documents_df(spark, enumerate([line, copy]))
        ).collect()
    assert [row.text for row in sorted(result)] == [line, ""]
    assert 0 < max(cpu_times_ns) < 10e9


def test_sample_removes_duplicates_and_retains_most_distinct_lines(spark, sample_dir):
    def collect_normalized_lines(df):
        return [
            normalized
            for row in records(df)
            for line in row["text"].split("\n")
            if (normalized := normal(line))
        ]

    before = collect_normalized_lines(read_corpus_table(spark, sample_dir, "documents"))
    after = collect_normalized_lines(deduplicated_lines(spark, sample_dir))
    assert 0.95 * len(set(before)) < len(after) == len(set(after)) < len(set(before))


def test_handles_edge_case_rows(spark):
    rng = random.Random(8)
    long_line = " ".join(random_words(rng, 50_000))
    multiline_text = "\n".join(f"line {index * 7919:x}" for index in range(5000))
    rows = [
        (1, None),
        (2, ""),
        (None, "Sign up!"),
        (3, "a b\n\n---\nSIGN  UP\r\nA, b.\n---"),
        (4, "same\nsame"),
        (4, "same\nsame"),
    ]
    rows += [
        (5, long_line),
        (6, f"{long_line} end\nown"),
        (7, multiline_text),
        (8, "tied"),
        (8, "Tied."),
    ]
    df = make_documents_df(
        spark, [(*row, "mine", 0) for row in rows], "document string, n_removed int"
    )
    result = remove_similar_lines(df, LineMatchConfig(min_similarity=0.95))
    assert result.columns == [
        "doc_id",
        "text",
        "document",
        "n_removed",
        "n_lines",
    ] and result.count() == len(rows)
    actual = {
        key: (row["text"], row["n_lines"], row["n_removed"])
        for key, row in collect_by_key(result.filter("doc_id <=> 8 = false")).items()
    }
    assert actual == {
        1: (None, 0, 0),
        2: ("", 1, 0),
        None: ("Sign up!", 1, 0),
        3: ("a b\n\n---\n---", 6, 2),
        4: ("same", 2, 1),
        5: (long_line, 1, 0),
        6: ("own", 2, 1),
        7: (multiline_text, 5000, 0),
    }
    assert sorted(row.n_removed for row in result.filter("doc_id = 8").collect()) == [
        0,
        1,
    ]


def test_empty_table(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []
