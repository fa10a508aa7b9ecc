"""Null-safe joins and skew-tolerant many-to-one joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.estimates import frequent_values
from ledgerloom.operators.sizing import fits_broadcast, shuffle_partitions

# Track this many keys per potential hot key for sufficiently accurate counts, capped at Spark's maximum sketch size.
_TRACKED_PER_HOT_KEY = 10
_LARGEST_SKETCH = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the join keys of a small batch, using a broadcast semi join.

    The table is scanned but not shuffled. It is returned unchanged if it is small enough to broadcast,
    or if the batch's keys are not.
    """
    if fits_broadcast(table) or not fits_broadcast(batch_keys := batch.select(*keys)):
        return table
    return join_null_safe(table, F.broadcast(batch_keys.distinct()), keys, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key, handling key skew in `df`.

    The lookup table is broadcast if it fits. Otherwise one pass over `df` detects the hot keys,
    whose rows are salted across tasks, with the matching lookup row replicated for each salt.
    """
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        lookup_df = prefilter_by_keys(lookup_df, df, keys)
        num_salts = _salts_per_key(df, keys)
        # Salting by input partition splits even identical rows, and is deterministic across task retries.
        df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    joined = (
        join_null_safe(df, lookup_df, keys, how)
        if null_safe
        else df.join(lookup_df, list(keys), how)
    )
    return joined.drop("_salt")


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts each key needs so that no salted key exceeds half an average shuffle partition."""
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    num_partitions = shuffle_partitions(df)
    # Fewer than 2 * num_partitions keys can each exceed half a partition, so no hot key is missed.
    sketch_size = min(2 * num_partitions * _TRACKED_PER_HOT_KEY, _LARGEST_SKETCH)
    top_keys = frequent_values(
        df, key_hash, min(2 * num_partitions, sketch_size), sketch_size
    ).collect()
    salt_counts = {
        key: math.ceil(2 * num_partitions * count / total)
        for key, count, total in top_keys
    }
    entries = [f"{key}L, {count}" for key, count in salt_counts.items() if count > 1]
    if not entries:
        return F.lit(1)
    return F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(entries)})"), key_hash), F.lit(1)
    )
