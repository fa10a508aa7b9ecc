"""The three measures that the dashboard recomputes for any slice, and tables that precompute them.

`by` accepts ledger columns as well as year, quarter, month, month_year and product_type. Slices use
each row's own attributes, because joining to the customer dimension would duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.money import money_sum_or_zero, total
from ledgerloom.ledger.schema import INSURANCE
from ledgerloom.operators.cubes import count_distinct_cube
from ledgerloom.operators.joins import union_all

# The measures as Spark SQL aggregate expressions over the exported fact table, for tools that evaluate them directly.
MEASURE_FORMULAS = {
    "Loss Ratio": (
        f"coalesce(try_divide(sum(claim_amount) FILTER (WHERE product_category = '{INSURANCE}'), "
        f"sum(revenue) FILTER (WHERE product_category = '{INSURANCE}')), 0)"
    ),
    "Customer Retention Rate": (
        "1 - coalesce(try_divide(count(DISTINCT customer_id) FILTER (WHERE churn_flag = 1), "
        "count(DISTINCT customer_id)), 0)"
    ),
    "Budget Variance %": (
        "coalesce(try_divide(coalesce(sum(actual_amount), 0) - sum(budget_amount), sum(budget_amount)), 0)"
    ),
}

CUBE_SLICERS = ("year", "segment", "region", "product_category")


def additive_amounts() -> dict[str, Column]:
    """Return the row-level expressions that are summed to derive revenue, profit, loss ratio and budget variance."""
    return {
        "revenue": F.col("revenue"),
        "profit": terms.profit(),
        "total_budget": F.col("budget_amount"),
        "total_actual": F.col("actual_amount"),
        "insurance_claims": terms.insurance_amount("claim_amount"),
        "insurance_revenue": terms.insurance_amount("revenue"),
    }


def _sum_across_slicer(
    totals: DataFrame, by: Sequence[str], slicer: str, columns: Sequence[str]
) -> DataFrame:
    """Sum `columns` across all values of `slicer`, since a measure's filter overrides a slicer on the same column."""
    if slicer not in by:
        return totals
    window = Window.partitionBy(*(name for name in by if name != slicer))
    return totals.withColumns({name: F.sum(name).over(window) for name in columns})


def _with_loss_ratio(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = _sum_across_slicer(
        totals, by, "product_category", ["insurance_claims", "insurance_revenue"]
    )
    return totals.withColumn("loss_ratio", terms.loss_ratio())


def loss_ratio(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute insurance claims divided by insurance revenue. Every category in a slice shows the insurance figures."""
    totals = (
        terms.with_slicers(ledger)
        .groupBy(*by)
        .agg(
            money_sum_or_zero(terms.insurance_amount("claim_amount")).alias(
                "insurance_claims"
            ),
            money_sum_or_zero(terms.insurance_amount("revenue")).alias(
                "insurance_revenue"
            ),
        )
    )
    return _with_loss_ratio(totals, by)


def retention_rate(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of each slice's distinct customers that have no churn row in that slice."""
    totals = (
        terms.with_slicers(ledger)
        .groupBy(*dict.fromkeys([*by, "customer_id"]))
        .agg(F.bool_or(terms.is_churn()).alias("churned"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("customers"),
            F.count_if("churned").alias("churned_customers"),
        )
    )
    totals = _sum_across_slicer(totals, by, "churn_flag", ["churned_customers"])
    return totals.withColumn("retention_rate", terms.retention_rate())


def budget_variance_pct(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute overspend as a fraction of each slice's total budget (a ratio of sums, not a mean of ratios)."""
    return (
        terms.with_slicers(ledger)
        .groupBy(*by)
        .agg(
            money_sum_or_zero("budget_amount").alias("total_budget"),
            money_sum_or_zero("actual_amount").alias("total_actual"),
        )
        .withColumn("budget_variance_pct", terms.budget_variance_pct())
    )


def build_measure_cube(
    ledger: DataFrame, by: Sequence[str] = CUBE_SLICERS
) -> DataFrame:
    """Build a cube of revenue, profit and the three measures over every subset of the slicers.

    `level` is the grouping ID: one bit is set per rolled-up slicer, with the last slicer as the lowest bit.
    Only pre-aggregated totals are expanded across grouping sets, never individual rows or customers.
    """
    ledger = terms.with_slicers(ledger)
    amounts = additive_amounts()
    amount_cube = (
        ledger.groupBy(*by)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .cube(*by)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )
    flagged_rows = ledger.withColumn("churning", terms.sightings())
    customer_cube = count_distinct_cube(
        flagged_rows, "customer_id", by, within=["churning"]
    )
    totals = (
        union_all([amount_cube, customer_cube])
        .groupBy("level", *by)
        .agg(
            *(money_sum_or_zero(name).alias(name) for name in amounts),
            total(F.when(~F.col("churning"), F.col("members"))).alias("customers"),
            total(F.when(F.col("churning"), F.col("members"))).alias(
                "churned_customers"
            ),
        )
    )
    return _with_loss_ratio(totals, ["level", *by]).select(
        "level",
        *by,
        "revenue",
        "profit",
        "customers",
        terms.retention_rate().alias("retention_rate"),
        terms.budget_variance_pct().alias("budget_variance_pct"),
        "loss_ratio",
    )
