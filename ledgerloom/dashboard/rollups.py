"""Daily and per-customer ledger aggregates, sufficient to build the KPIs and the star schema dimensions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.operators import moments
from ledgerloom.operators.sizing import coalesce_if_small
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import stage


class Rollups(NamedTuple):
    """Sums of `additive_kpi_terms` per date and product category, and the output of `aggregate_by_customer`."""

    days: DataFrame
    customers: DataFrame


def additive_kpi_terms() -> dict[str, Column]:
    """Return the row-level expressions that the KPIs sum. Means are split into sum and count to stay additive."""
    return {
        "sum_revenue": F.col("revenue"),
        "sum_cost": F.col("cost"),
        "sum_profit": terms.profit(),
        "sum_budget": F.col("budget_amount"),
        "sum_actual": F.col("actual_amount"),
        "sum_variance": terms.variance(),
        "count_variance": terms.variance().isNotNull().cast("int"),
        "sum_variance_pct": terms.variance_pct(),
        "count_variance_pct": terms.variance_pct().isNotNull().cast("int"),
        "sum_claims": terms.insurance_amount("claim_amount"),
        "sum_premiums": terms.insurance_amount("revenue"),
        "sum_abs_premiums": F.abs(terms.insurance_amount("revenue")),
        "sum_churn_flags": F.col("churn_flag"),
        "sum_orders": F.col("orders_count"),
    }


def aggregate_by_customer(
    ledger_df: DataFrame, group_cols: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Sum `sum_exprs` and compute budget variance moments (`own`) per group, customer and attribute combination."""
    return ledger_df.groupBy(
        *group_cols, "customer_id", *terms.CUSTOMER_ATTRIBUTES
    ).agg(
        moments.summarize_moments(terms.variance().cast("double")).alias("own"),
        *(F.sum(sum_exprs[name]).alias(name) for name in sum_exprs),
    )


def build_rollups(ledger_df: DataFrame) -> Rollups:
    """Stage both rollups of a typed ledger so that multiple outputs share the same two scans."""
    agg_exprs = (F.sum(expr).alias(name) for name, expr in additive_kpi_terms().items())
    daily_df, customers_df = run_concurrently(
        ledger_df.sparkSession,
        lambda: stage(
            ledger_df.groupBy("date", "product_category").agg(*agg_exprs), "days"
        ),
        lambda: stage(aggregate_by_customer(ledger_df, (), {}), "customers"),
    )
    return Rollups(coalesce_if_small(daily_df), customers_df)
