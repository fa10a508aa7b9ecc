"""Test the helper bounds and invariants that the operators rely on."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import rebatch_by_key, lowest_reachable
from ledgerloom.llm.sampling import sample_texts
from ledgerloom.llm.tiles import compare_in_blocks
from tests.llm.support import make_documents_df, connected_components


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in rebatch_by_key(batches, ["key"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]


def test_lowest_reachable_matches_union_find():
    rng = random.Random(11)
    edges = [(rng.randrange(-500, 500), rng.randrange(-500, 500)) for _ in range(600)]
    ids, roots = lowest_reachable(*np.array(edges).T)
    assert dict(zip(ids, roots, strict=True)) == connected_components(ids, edges)


def test_text_sample_is_bounded_balanced_and_deterministic(spark):
    df = make_documents_df(
        spark,
        [(n, f"text {n:04}", "ab"[n % 10 == 0]) for n in range(3000)]
        + [(0, "x" * 999, "b")],
        "label string",
    )
    sample = sorted(sample_texts(df, 1000, seed=1).collect())
    assert Counter(row.label for row in sample) == {"a": 50, "b": 50}
    assert sample == sorted(sample_texts(df.repartition(7), 1000, seed=1).collect())


def test_skewed_group_is_split_into_bounded_tiles_covering_each_pair_once(
    spark_at_scale,
):
    def count_tile_rows(tiles):
        for probes, members in tiles:
            yield pa.record_batch({"probes": [len(probes)], "members": [len(members)]})

    df = spark_at_scale.range(3000).withColumn(
        "group", F.when(F.col("id") < 1000, -1).otherwise(F.col("id") % 100)
    )
    tile_sizes = compare_in_blocks(
        df.filter("id % 2 = 0"),
        df,
        count_tile_rows,
        "probes long, members long",
        F.lit(1 / 100),
    ).collect()
    assert (
        sum(probe_count * member_count for probe_count, member_count in tile_sizes)
        == 500 * 1000 + 50 * 20 * 20
    )
    assert max(map(max, tile_sizes)) < 150
