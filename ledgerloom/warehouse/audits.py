"""Data quality audits that report constraint violations and inconsistencies in the warehouse."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import money_sum, money_sum_or_zero, total
from ledgerloom.functions.text import fold_name
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.screening import build_findings_array
from ledgerloom.operators.sizing import fits_broadcast
from ledgerloom.sources.scratch import literal_table, stage
from ledgerloom.warehouse.constraints import (
    deduplicate_with_counts,
    is_orphan,
    with_parent_flags,
)
from ledgerloom.warehouse.kpis import VIEW_DIMENSIONS
from ledgerloom.warehouse.schema import (
    DECIMAL_TYPES,
    DIMENSION_KEYS,
    FACT,
    MAX_LENGTHS,
    NATURAL_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    Tables,
    is_too_large,
    is_too_long,
)

NAMED_DIMENSIONS = ("dim_product", "dim_segment", "dim_country")


def key_violations(tables: Tables) -> DataFrame:
    """Report duplicate and null primary keys.

    A `distinct_rows` of 1 means the same row was reloaded; a higher value means the rows conflict.
    """

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        key = PRIMARY_KEYS[table_name]
        is_violation = F.isnull(key) | (F.col("row_count") > 1)
        if not fits_broadcast(df):
            # For large tables, find the invalid keys first so that only their rows need a full-row comparison.
            invalid_keys_df = (
                df.groupBy(key)
                .agg(F.count("*").alias("row_count"))
                .filter(is_violation)
                .select(key)
            )
            df = lookup_join(
                df,
                stage(invalid_keys_df, "offending-keys"),
                [key],
                "left_semi",
                null_safe=True,
            )
        return (
            deduplicate_with_counts(df)
            .groupBy(key)
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter(is_violation)
            .withColumnRenamed(key, "key_value")
            .withColumn("table_name", F.lit(table_name))
        )

    problem = (
        F.when(F.isnull("key_value"), "null").otherwise("duplicate").alias("problem")
    )
    violations_df = union_all(
        audit_table(table_name, df) for table_name, df in tables.items()
    )
    return violations_df.select(
        "table_name", "key_value", problem, "row_count", "distinct_rows"
    )


def null_counts(tables: Tables) -> DataFrame:
    """Count nulls in every required column, scanning each table once."""

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            F.count("*").alias("row_count"),
            *(F.count(column).alias(column) for column in REQUIRED_COLUMNS[table_name])
        )
        return counts_df.unpivot(
            "row_count", None, "column_name", "present"
        ).withColumn("table_name", F.lit(table_name))

    null_count = F.col("row_count") - F.col("present")
    return union_all(
        audit_table(table_name, df) for table_name, df in tables.items()
    ).select(
        "table_name",
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        (null_count == 0).alias("passed"),
    )


def _sales_per_key(fact_df: DataFrame, dim_names: Sequence[str]) -> DataFrame:
    foreign_keys = [DIMENSION_KEYS[dim_name] for dim_name in dim_names]
    return (
        fact_df.unpivot(
            ["sales_key", "net_sales"], foreign_keys, "column_name", "key_value"
        )
        .dropna(subset="key_value")
        .groupBy("column_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            money_sum("net_sales").alias("net_sales"),
            F.min("sales_key").alias("first_sales_key"),
        )
    )


def find_orphan_keys(warehouse: Tables) -> DataFrame:
    """Report orphaned foreign keys and the affected sales, scanning the fact table once."""
    dim_keys_df = union_all(
        warehouse[dim_name].select(
            F.lit(key).alias("column_name"), F.col(key).alias("key_value")
        )
        for dim_name, key in DIMENSION_KEYS.items()
    )
    return _sales_per_key(warehouse[FACT], list(DIMENSION_KEYS)).join(
        dim_keys_df, dim_keys_df.columns, "left_anti"
    )


def oversized_values(tables: Tables) -> DataFrame:
    """Report values that exceed their declared length or numeric range, identifying each row by its first column."""

    def build_finding(column: str, problem: str, length: Column) -> dict[str, Column]:
        return {
            "column_name": F.lit(column),
            "problem": F.lit(problem),
            "text_length": length.cast("int"),
        }

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        string_columns = [column for column in df.columns if column in MAX_LENGTHS]
        decimal_columns = [column for column in df.columns if column in DECIMAL_TYPES]
        checks = [
            (is_too_long(column), build_finding(column, "too_long", F.length(column)))
            for column in string_columns
        ]
        checks += [
            (is_too_large(column), build_finding(column, "too_large", F.lit(None)))
            for column in decimal_columns
        ]
        return df.filter(
            reduce(or_, (is_violation for is_violation, _ in checks))
        ).select(
            F.lit(table_name).alias("table_name"),
            F.col(df.columns[0]).alias("row_key"),
            F.inline(build_findings_array(checks)),
        )

    return union_all(
        audit_table(table_name, df) for table_name, df in tables.items()
    ).distinct()


def arithmetic_mismatches(
    fact_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Report, per day, the stored measures that differ from their recomputed values by more than `tolerance`."""
    expected = {
        "gross_sales": F.col("units_sold") * F.col("sale_price"),
        "net_sales": F.col("gross_sales") - F.col("discounts"),
        "cogs": F.col("units_sold") * F.col("manufacturing_price"),
        "profit": F.col("net_sales") - F.col("cogs"),
    }
    diffs_df = fact_df.select(
        "date_key",
        *(
            (F.col(rule) - value).cast("decimal(38,4)").alias(rule)
            for rule, value in expected.items()
        )
    )

    def summarize_rule(rule: str) -> Column:
        failing_diff = F.when(F.abs(rule) > tolerance, F.col(rule))
        return F.struct(
            F.count(rule).alias("checked_rows"),
            F.count(failing_diff).alias("failed_rows"),
            F.sum(failing_diff).alias("total_gap"),
            F.max(F.abs(failing_diff)).alias("largest_gap"),
        ).alias(rule)

    return (
        diffs_df.groupBy("date_key")
        .agg(*map(summarize_rule, expected))
        .unpivot("date_key", None, "rule", "outcome")
        .select("rule", "date_key", "outcome.*")
        .filter(F.col("failed_rows") > 0)
    )


def find_name_collisions(warehouse: Tables) -> DataFrame:
    """Report members whose names collide under a case- and accent-insensitive collation, with fact row counts."""
    members_df = union_all(
        warehouse[dim_name].select(
            F.lit(dim_name).alias("table_name"),
            F.lit(DIMENSION_KEYS[dim_name]).alias("column_name"),
            F.col(DIMENSION_KEYS[dim_name]).alias("key_value"),
            F.col(NATURAL_KEYS[dim_name][0]).alias("name"),
        )
        for dim_name in NAMED_DIMENSIONS
    )
    members_df = stage(
        members_df.dropna(subset="name").withColumn("folded", fold_name("name")),
        "members",
    )
    collisions_df = (
        members_df.groupBy("table_name", "folded")
        .agg(
            F.min("key_value").alias("group_key"),
            F.count("*").alias("group_size"),
            F.count_distinct("name").alias("spellings"),
        )
        .filter(F.col("group_size") > 1)
    )
    return (
        lookup_join(members_df, collisions_df, ["table_name", "folded"], "inner")
        .join(
            _sales_per_key(warehouse[FACT], NAMED_DIMENSIONS),
            ["column_name", "key_value"],
            "left",
        )
        .select(
            "table_name",
            F.col("key_value").alias("member_key"),
            "name",
            "group_key",
            "group_size",
            "spellings",
            F.zeroifnull("row_count").alias("fact_rows"),
        )
    )


def view_reconciliation(warehouse: Tables) -> DataFrame:
    """Reconcile fact totals with the KPI view, grouping excluded rows by their first unmatched dimension."""
    fact_df = warehouse[FACT]
    exclusions = {
        dim_name.replace("dim_", "no_"): is_orphan(dim_name)
        for dim_name in VIEW_DIMENSIONS
    }
    outcome = F.coalesce(
        *(F.when(condition, reason) for reason, condition in exclusions.items()),
        F.lit("in_view")
    )
    measures = ("net_sales", "profit", "cogs", "discounts")
    sales_df = with_parent_flags(fact_df, warehouse, VIEW_DIMENSIONS).select(
        outcome.alias("outcome"), F.lit(1).alias("row_count"), *measures
    )
    all_outcomes_df = literal_table(
        fact_df.sparkSession,
        [(name,) for name in (*exclusions, "in_view")],
        "outcome string",
    )
    return (
        union_all([sales_df, all_outcomes_df])
        .groupBy("outcome")
        .agg(
            total("row_count").alias("row_count"),
            *(money_sum_or_zero(name).alias(name) for name in measures)
        )
    )
