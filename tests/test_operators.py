"""Test the generic DataFrame operators against plain Python results, using the query plans chosen for large tables."""

import random
import statistics
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import moments
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.cubes import count_distinct_cube
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.joins import lookup_join, prefilter_by_keys
from ledgerloom.operators.medians import exact_medians
from ledgerloom.operators.ordering import aggregate_preceding, number_rows
from ledgerloom.sources.scratch import literal_table
from tests.support import column, get_physical_plan


def create_skewed_df(spark, num_rows=6000):
    """Create a DataFrame whose key is 0 in a third of the rows and null in a sixth."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END")
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_broadcast_join(
    spark, spark_at_scale, how, null_safe
):
    def build_join(session):
        lookup_df = literal_table(
            session,
            [(None, "none"), (0, "hot"), (2, "cold"), (-1, "unused")],
            "key int, name string",
        )
        return lookup_join(
            create_skewed_df(session), lookup_df, ["key"], how, null_safe
        )

    assert "Broadcast" not in get_physical_plan(build_join(spark_at_scale))
    assert Counter(build_join(spark_at_scale).collect()) == Counter(
        build_join(spark).collect()
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark_at_scale):
    session = spark_at_scale.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.enabled": False,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    joined_df = lookup_join(
        create_skewed_df(session),
        session.range(6000).toDF("key"),
        ["key"],
        "inner",
        null_safe=True,
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6000 / 8
    )


def test_small_batch_prefilters_large_table_before_shuffle(spark):
    batch_df = literal_table(spark, [(1,), (1,), (None,), (-5,)], "key bigint")
    large_df = spark.range(5_000_000).selectExpr(
        "nullif(id, 0) AS key", "id + 10 AS value"
    )
    assert Counter(prefilter_by_keys(large_df, batch_df, ["key"]).collect()) == {
        (None, 10): 1,
        (1, 11): 1,
    }
    assert prefilter_by_keys(large_df, large_df, ["key"]) is large_df
    joined_df = lookup_join(batch_df, large_df, ["key"], null_safe=True)
    assert Counter(joined_df.collect()) == {(1, 11): 2, (None, 10): 1, (-5, None): 1}


def test_keep_first_applies_group_limit_before_shuffle(spark):
    deduplicated_df = keep_first(create_skewed_df(spark), ["key"], [F.desc("id")])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    latest_ids = {key: row_id for row_id, key in deduplicated_df.collect()}
    assert (latest_ids[0], latest_ids[None], len(latest_ids)) == (5997, 5995, 3002)


def test_row_numbers_are_consecutive_across_range_partitions(spark_at_scale):
    numbered_df = number_rows(
        create_skewed_df(spark_at_scale), [F.desc("key"), "id"], "number", start=10
    )
    expected = [
        row.id
        for row in create_skewed_df(spark_at_scale)
        .orderBy(F.desc("key"), "id")
        .collect()
    ]
    assert column(numbered_df, "number", "number") == list(range(10, 6010))
    assert column(numbered_df, "id", "number") == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_range_partitions(spark_at_scale, keys):
    df = create_skewed_df(spark_at_scale).withColumn(
        "value", F.expr("if(id % 7 = 0, NULL, id * 37 % 101)")
    )
    result_df = aggregate_preceding(
        df, keys, ["id"], sums={"sum": F.col("value")}, maxima={"previous": F.col("id")}
    )
    groups = {}
    for row in sorted(result_df.collect(), key=lambda row: row.id):
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    assert result_df.columns == ["id", "key", "value", "sum", "previous"]
    for group in groups.values():
        assert [row["sum"] for row in group] == list(
            accumulate((row.value or 0 for row in group[:-1]), initial=0)
        )
        assert [row.previous for row in group] == [
            None,
            *(row.id for row in group[:-1]),
        ]


def test_running_aggregates_spread_hot_key_across_partitions(spark_at_scale):
    result_df = aggregate_preceding(
        create_skewed_df(spark_at_scale), ["key"], ["id"], sums={"turn": F.lit(1)}
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result_df.select(
            F.spark_partition_id(), "turn"
        ).collect()
    )
    assert max(partition_sizes.values()) < 6000 / 3


@pytest.mark.parametrize("by", [["a"], ["a", "b", "c"]])
def test_count_distinct_cube_matches_spark_cube(spark, by):
    df = create_skewed_df(spark, 600).selectExpr(
        "ifnull(key % 50, -1) AS key", "nullif(id % 4, 0) a", "id % 7 b", "id % 5 c"
    )
    expected_df = df.cube(*by).agg(F.grouping_id(), F.count_distinct("key"))
    result_df = count_distinct_cube(df, "key", by).select(*by, "level", "members")
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


def test_medians_are_exact(spark):
    rng = random.Random(1)
    columns = {
        "cents": [round(rng.lognormvariate(8, 1), 2) for _ in range(3000)],
        "dense": [1e9 + rng.random() / 1000 for _ in range(2999)] + [1.001e9],
        "odd_count": [rng.uniform(-5, -4) for _ in range(2999)] + [None],
        "mostly_zero": [rng.choice([0.0, -0.0, 0.0, -3.0, 8.0]) for _ in range(3000)],
        "two_halves": [-1e308, 1e308] * 1500,
        "tiny": [rng.random() * 1e-300 for _ in range(3000)],
        "single": [7.5] + [None] * 2999,
    }
    df = literal_table(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    expected = {
        name: statistics.median(v for v in values if v is not None)
        for name, values in columns.items()
    }
    assert exact_medians(
        df.withColumn("none", F.lit(None)), [*columns, "none"]
    ) == expected | {"none": None}


def test_merged_stddev_is_numerically_stable_for_large_values(spark):
    rows = [
        (group, 1e9 + group + index / 8)
        for group in range(1, 6)
        for index in range(group)
    ] + [(9, None)]
    df = literal_table(spark, rows, "weight int, value double")
    summaries_df = df.groupBy("weight").agg(
        moments.summarize_moments("value").alias("s")
    )
    merged_df = summaries_df.agg(
        moments.sample_stddev(
            moments.merge(moments.weight_summary(F.col("s"), F.col("weight")))
        )
    )
    repeated_values = [value for weight, value in rows[:-1] for _ in range(weight)]
    assert merged_df.first()[0] == pytest.approx(
        statistics.stdev(repeated_values), rel=1e-6
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (9, 9),
        *((50, leaf) for leaf in range(10, 40)),
    ]
    components = dict(
        connected_components(literal_table(spark, edges, "a int, b int")).collect()
    )
    assert components == {
        node: min(nodes)
        for nodes in (chain, [1, 2, 3], [50, *range(10, 40)])
        for node in nodes
    }
