"""Approximate quantiles and frequent values from fixed-size sketches.

A plain aggregation would merge the sketches of all map tasks in a single task, which dominates the
runtime at a million tasks. Here they are first merged in a fixed number of shards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_SHARDS = 256
# KLL sketches are exact up to this many values; beyond that, the normalized rank error is about 0.0003.
QUANTILE_SKETCH_SIZE = 10_000


def _shard_id() -> Column:
    return F.spark_partition_id() % MERGE_SHARDS


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate the named quantiles per group, along with the exact `value_count` and maximum (`greatest`).

    Groups with only null values are omitted.
    """
    return (
        df.select(
            *group_cols,
            value.cast("double").alias("_value"),
            _shard_id().alias("_shard"),
        )
        .groupBy(*group_cols, "_shard")
        .agg(
            F.count("_value").alias("value_count"),
            F.max("_value").alias("greatest"),
            F.expr(f"kll_sketch_agg_double(_value, {QUANTILE_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
        .filter(F.col("value_count") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.max("greatest").alias("greatest"),
            F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"kll_sketch_get_quantile_double(sketch, {q}D)")
                for name, q in quantiles.items()
            }
        )
        .drop("sketch")
    )


def frequent_values(df: DataFrame, value: Column, k: int, tracked: int) -> DataFrame:
    """Return up to `k` most frequent values as `value`, its estimated `approx_rows`, and the exact `total_rows`.

    The error of each estimate is at most 3.5 / `tracked` of the total row count.
    """
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})"
    return (
        df.select(value.alias("value"), _shard_id().alias("shard"))
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Without a grouping key, empty tasks would emit empty aggregation states, which Spark fails to combine.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("commonest"), F.sum("rows").alias("total_rows"))
        .select(F.inline("commonest").alias("value", "approx_rows"), "total_rows")
    )
