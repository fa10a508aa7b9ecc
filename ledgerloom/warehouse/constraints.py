"""Row-level validation of warehouse tables against their declared constraints."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.screening import REJECT_REASONS_COLUMN, with_reasons
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import stage
from ledgerloom.warehouse.schema import (
    DIMENSION_KEYS,
    FACT,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    Tables,
    dimension_join_order,
    value_violations,
)


def with_parent_flags(
    fact_df: DataFrame, dimensions: Tables, dim_names: Iterable[str]
) -> DataFrame:
    """Flag whether each fact row has a match in each of the given dimensions, for use by `is_orphan`."""
    for dim_name in dimension_join_order(dim_names):
        key = DIMENSION_KEYS[dim_name]
        fact_df = lookup_join(
            fact_df,
            dimensions[dim_name].select(key, F.lit(True).alias(f"_in_{dim_name}")),
            [key],
        )
    return fact_df


def is_orphan(dim_name: str) -> Column:
    """Return whether a fact row's foreign key is null or missing from the dimension. Requires `with_parent_flags`."""
    return F.isnull(f"_in_{dim_name}")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows, recording the number of occurrences in `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def validate_dimension(dim_name: str, dim_df: DataFrame) -> DataFrame:
    """Return a dimension's distinct rows with their constraint violations.

    If different rows share a primary key, all of them are flagged.
    """
    deduped_df = deduplicate_with_counts(dim_df)
    conflicts_df = _find_duplicate_keys(
        deduped_df, PRIMARY_KEYS[dim_name], "_conflicts"
    )
    return with_reasons(
        lookup_join(deduped_df, conflicts_df, [PRIMARY_KEYS[dim_name]]),
        _table_violations(dim_name, dim_df),
    ).drop("_conflicts")


def validate_fact(fact_df: DataFrame, dimensions: Tables) -> DataFrame:
    """Return distinct fact rows with their constraint violations, including foreign key checks against `dimensions`.

    Duplicate and orphaned keys are found using only the key columns. The fact table is then staged once, and only
    rows that share a primary key need a full-row comparison.
    """
    key = PRIMARY_KEYS[FACT]

    def stage_orphan_keys(dim_name: str) -> DataFrame:
        foreign_keys_df = fact_df.select(DIMENSION_KEYS[dim_name]).distinct()
        unmatched_df = foreign_keys_df.join(
            dimensions[dim_name], DIMENSION_KEYS[dim_name], "left_anti"
        )
        return stage(
            unmatched_df.withColumn(f"_not_in_{dim_name}", F.lit(True)), "orphans"
        )

    duplicate_keys_df, *orphan_key_dfs = run_concurrently(
        fact_df.sparkSession,
        lambda: stage(_find_duplicate_keys(fact_df, key, "_repeats"), "repeated-keys"),
        *(partial(stage_orphan_keys, dim_name) for dim_name in dimensions),
    )
    flagged_df = fact_df
    violations = _table_violations(FACT, fact_df)
    for dim_name, orphan_keys_df in zip(dimensions, orphan_key_dfs, strict=True):
        flagged_df = lookup_join(flagged_df, orphan_keys_df, [DIMENSION_KEYS[dim_name]])
        violations[f"no_parent:{DIMENSION_KEYS[dim_name]}"] = F.isnotnull(
            f"_not_in_{dim_name}"
        )
    flagged_df = stage(
        lookup_join(flagged_df, duplicate_keys_df, [key], null_safe=True), FACT
    )
    duplicates_df = stage(
        deduplicate_with_counts(flagged_df.filter("_repeats")), "key-sharers"
    )
    duplicates_df = lookup_join(
        duplicates_df,
        stage(_find_duplicate_keys(duplicates_df, key, "_conflicts"), "conflicts"),
        [key],
    )
    deduped_df = union_all(
        [
            flagged_df.filter(F.isnull("_repeats")).withColumn("copies", F.lit(1)),
            duplicates_df,
        ]
    )
    return with_reasons(deduped_df, violations).select(
        *fact_df.columns, "copies", REJECT_REASONS_COLUMN
    )


def _find_duplicate_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    return (
        df.groupBy(key).agg((F.count("*") > 1).alias(flag_column)).filter(flag_column)
    )


def _table_violations(table_name: str, df: DataFrame) -> dict[str, Column]:
    return value_violations(REQUIRED_COLUMNS[table_name], df.columns) | {
        f"duplicate:{PRIMARY_KEYS[table_name]}": F.isnotnull("_conflicts")
    }
