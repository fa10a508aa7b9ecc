"""Deduplicate the product, segment and country dimensions and remap the fact table's foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.functions.text import fold_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import stage
from ledgerloom.warehouse.schema import (
    DIMENSION_KEYS,
    NATURAL_KEYS,
    Tables,
    dimension_join_order,
)


def build_survivor_key_map(dim_name: str, dim_df: DataFrame) -> DataFrame:
    """Map each duplicate's key (`removed_key`) to the lowest key in its duplicate group (`surviving_key`).

    Name matching is case- and accent-insensitive. Products must also match on category, compared null-safely.
    Members with a null name are never treated as duplicates.
    """
    name_column, *extra_keys = NATURAL_KEYS[dim_name]
    dedup_keys = ["folded", *extra_keys]
    key = F.col(DIMENSION_KEYS[dim_name]).alias("removed_key")
    normalized_df = stage(
        dim_df.dropna(subset=name_column).select(
            key, fold_name(name_column).alias("folded"), *extra_keys
        ),
        "members",
    )
    groups_df = normalized_df.groupBy(*dedup_keys).agg(
        F.min("removed_key").alias("surviving_key"), F.count("*").alias("members")
    )
    survivors_df = stage(groups_df.filter(F.col("members") > 1), "survivors")
    return (
        lookup_join(normalized_df, survivors_df, dedup_keys, "inner", null_safe=True)
        .filter(F.col("removed_key") != F.col("surviving_key"))
        .select("removed_key", "surviving_key")
    )


def surviving_members(
    dim_name: str, dim_df: DataFrame, key_map_df: DataFrame
) -> DataFrame:
    """Drop the duplicate members listed in the key map, leaving the remaining rows unchanged."""
    return dim_df.join(
        key_map_df, F.col(DIMENSION_KEYS[dim_name]) == F.col("removed_key"), "left_anti"
    )


def remap_fact_keys(fact_df: DataFrame, key_maps: Tables) -> DataFrame:
    """Replace each removed foreign key with its surviving key. Duplicate rows, orphans and null keys are preserved."""
    remapped_df = fact_df
    for dim_name in dimension_join_order(key_maps):
        key = DIMENSION_KEYS[dim_name]
        remapped_df = lookup_join(
            remapped_df, key_maps[dim_name].withColumnRenamed("removed_key", key), [key]
        )
        remapped_df = remapped_df.withColumn(
            key, F.coalesce("surviving_key", key)
        ).select(*fact_df.columns)
    return remapped_df


def member_totals(
    dim_name: str, dim_df: DataFrame, key_map_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return the merged duplicate count, fact row count and net sales for each member of a deduplicated dimension."""
    key = DIMENSION_KEYS[dim_name]
    merge_counts_df = key_map_df.groupBy(F.col("surviving_key").alias(key)).agg(
        F.count("*").alias("merged_members")
    )
    sales_df = fact_df.groupBy(key).agg(
        F.count("*").alias("fact_rows"), F.sum("net_sales").alias("net_sales")
    )
    return (
        dim_df.join(merge_counts_df, key, "left")
        .join(sales_df, key, "left")
        .select(
            F.lit(dim_name).alias("table_name"),
            F.col(key).alias("member_key"),
            F.col(NATURAL_KEYS[dim_name][0]).alias("name"),
            F.zeroifnull("merged_members").alias("merged_members"),
            F.zeroifnull("fact_rows").alias("fact_rows"),
            F.zeroifnull("net_sales").cast(MONEY_TYPE).alias("net_sales"),
        )
    )
