"""Rescale budgets to match actual spend by customer, category and month simultaneously.

Uses iterative proportional fitting. Given the category and month factors, a single window aggregation matches
every customer's total, so only those factors are iterated and the cells stay partitioned by customer.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import money_sum
from ledgerloom.operators.fixed_point import solve_fixed_point
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sizing import estimate_partition_count
from ledgerloom.sources.scratch import persist_as_table, scratch_scope, stage

MARGINS = ("product_category", "month_year")
# Extrapolation is unreliable far from the solution, so cap how much it can change any log factor.
_MAX_EXTRAPOLATION = 4.0


@scratch_scope()
def balance_budgets(ledger: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return `budget` per customer, category and month, with a `balanced_budget` matching all three marginal totals.

    Only rows with a positive budget and positive spend are included, which guarantees a solution.
    """
    cells = (
        ledger.filter((F.col("budget_amount") > 0) & (F.col("actual_amount") > 0))
        .groupBy(
            "customer_id", "product_category", month_label("date").alias("month_year")
        )
        .agg(
            money_sum("budget_amount").alias("budget"),
            F.sum("actual_amount").cast("double").alias("actual"),
        )
        .repartition(estimate_partition_count(ledger), "customer_id")
        .withColumn(
            "customer_actual", F.sum("actual").over(Window.partitionBy("customer_id"))
        )
        .persist()
    )
    try:
        margin_keys = cells.select(
            F.explode(F.array(*map(_margin_key, MARGINS))).alias("unknown")
        ).distinct()
        log_factors = solve_fixed_point(
            stage(margin_keys.withColumn("value", F.lit(0.0)), "factors"),
            partial(_proportional_steps, cells),
            error=F.max(F.abs(F.col("balanced") / F.col("actual") - 1)),
            loss=F.sum("divergence") / F.sum("actual"),
            tolerance=tolerance,
            longest_leap=_MAX_EXTRAPOLATION,
        )
        balanced = _rescale(cells, log_factors).select(
            "customer_id", *MARGINS, "budget", "balanced_budget"
        )
        return persist_as_table(balanced, "balanced")
    finally:
        cells.unpersist()


def _margin_key(margin: str) -> Column:
    return F.struct(F.lit(margin).alias("margin"), F.col(margin).alias("member"))


def _rescale(cells: DataFrame, log_factors: DataFrame) -> DataFrame:
    """Apply the scaling factors, then allocate each customer's actual spend proportionally across their cells."""
    weight = F.col("budget")
    for margin in MARGINS:
        factors = log_factors.filter(F.col("unknown.margin") == margin).select(
            "unknown.member", F.exp("value")
        )
        cells = lookup_join(
            cells, factors.toDF(margin, f"{margin}_factor"), [margin], null_safe=True
        )
        weight *= F.col(f"{margin}_factor")
    share = weight / F.sum(weight).over(Window.partitionBy("customer_id"))
    return cells.withColumn("balanced_budget", F.col("customer_actual") * share)


def _proportional_steps(cells: DataFrame, log_factors: DataFrame) -> DataFrame:
    """Compute the log factor updates that match category totals and then month totals, in one pass over the cells."""
    actual = F.col("actual")
    balanced = F.col("balanced_budget")
    measures = {
        "actual": actual,
        "balanced": balanced,
        "divergence": actual * F.ln(actual / balanced),
    }
    # After aggregation each category has one row per month, so the window partitions are small.
    category_window = Window.partitionBy("product_category")
    category_correction = F.when(
        F.col("unknown.margin") == "month_year", F.col("correction")
    ).otherwise(1)
    return (
        _rescale(cells, log_factors)
        .groupBy(*MARGINS)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .withColumn(
            "correction",
            F.sum("actual").over(category_window)
            / F.sum("balanced").over(category_window),
        )
        .withColumn("unknown", F.explode(F.array(*map(_margin_key, MARGINS))))
        .groupBy("unknown")
        .agg(
            F.ln(
                F.sum("actual") / F.sum(F.col("balanced") * category_correction)
            ).alias("step"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
