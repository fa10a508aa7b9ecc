"""The twelve headline KPIs and diagnostic reports for the regional risk KPI.

Regional risk is defined over the fact table joined to the customer dimension on `customer_id` alone.
That join is many-to-many and fans out most for the customers with the most rows. To avoid running it,
each customer's rows are aggregated into one summary, weighted by their dimension row count in each region.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.dashboard.rollups import (
    Rollups,
    aggregate_by_customer,
    additive_kpi_terms,
)
from ledgerloom.functions.money import money_sum_or_zero, ratio, total
from ledgerloom.ledger.cleaning import deduplicate_transactions
from ledgerloom.ledger.fills import compute_fill_values
from ledgerloom.ledger.repairs import abs_amounts, fill_nulls
from ledgerloom.operators import moments
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.scratch import stage

# KPI display names, in dashboard order.
DISPLAY_NAMES = {
    "total_revenue": "Total Revenue",
    "total_cost": "Total Cost",
    "total_profit": "Total Profit",
    "total_budget": "Total Budget",
    "total_actual_spend": "Total Actual Spend",
    "avg_budget_variance": "Avg Budget Variance",
    "avg_budget_variance_pct": "Avg Budget Variance %",
    "loss_ratio": "Loss Ratio",
    "total_customers": "Total Customers",
    "retention_rate": "Customer Retention Rate",
    "avg_orders_per_customer": "Avg Orders per Customer",
    "regional_risk_exposure": "Regional Risk Exposure",
}
_CUSTOMER_KPIS = {"total_customers", "retention_rate", "avg_orders_per_customer"}


def _customer_region_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "customer_id").orderBy("region")


def _aggregate_customer_regions(
    rollup: DataFrame, by: Sequence[str] = (), sums: Collection[str] = ()
) -> DataFrame:
    """Roll up `aggregate_by_customer` output to one row per slice, customer and region, summing the `sums` columns.

    `dimension_rows` counts the customer's attribute combinations in the region. `own` holds the moments of
    budget variance for those rows. `paired` holds them for all the customer's rows, weighted by `dimension_rows`.
    """
    regions = (
        # Repartition the pre-aggregated rows so the next aggregation and the per-customer windows share one shuffle.
        rollup.repartition(*by, "customer_id")
        .groupBy(*by, "customer_id", "region")
        .agg(
            F.count("*").alias("dimension_rows"),
            moments.merge(F.col("own")).alias("own"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
    customer_window = _customer_region_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = regions.withColumn("paired", moments.merge(F.col("own"), customer_window))
    return merged.withColumn(
        "paired", moments.weight_summary(F.col("paired"), F.col("dimension_rows"))
    )


def _compute_row_totals(kpi_terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the `additive_kpi_terms` columns into per-slice KPIs.

    The result also includes the `churn_flags` and `orders` totals needed for the two per-customer rates.
    """
    claims = total("sum_claims")
    premiums = total("sum_premiums")
    # Doubles that cancel out can leave floating-point error, which must not count as positive revenue.
    tolerance = (
        1e-13 * total("sum_abs_premiums")
        if ("sum_premiums", "double") in kpi_terms.dtypes
        else 0
    )
    aggregates = {
        "total_revenue": total("sum_revenue"),
        "total_cost": total("sum_cost"),
        "total_profit": total("sum_profit"),
        "total_budget": total("sum_budget"),
        "total_actual_spend": total("sum_actual"),
        "avg_budget_variance": ratio(F.sum("sum_variance"), F.sum("count_variance")),
        "avg_budget_variance_pct": ratio(
            F.sum("sum_variance_pct"), F.sum("count_variance_pct")
        ),
        "loss_ratio": F.when(premiums > tolerance, ratio(claims, premiums)).otherwise(
            0
        ),
        "churn_flags": total("sum_churn_flags"),
        "orders": total("sum_orders"),
    }
    return kpi_terms.groupBy(*by).agg(
        *(expr.cast("double").alias(name) for name, expr in aggregates.items())
    )


def _compute_customer_totals(rollup: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the two per-slice KPIs that require a shuffle by customer, from `aggregate_by_customer` output."""
    is_first_region = F.row_number().over(_customer_region_window(by)) == 1
    regions = (
        _aggregate_customer_regions(rollup, by)
        .withColumn("counts_customer", is_first_region & F.isnotnull("customer_id"))
        .groupBy(*by, "region")
        .agg(
            F.count_if("counts_customer").alias("customers"),
            moments.merge(F.col("paired")).alias("paired"),
        )
    )
    stddev = F.when(F.col("region").isNotNull(), moments.sample_stddev(F.col("paired")))
    return regions.groupBy(*by).agg(
        F.greatest(F.sum("customers"), F.lit(1)).alias("total_customers"),
        F.avg(stddev).alias("regional_risk_exposure"),
    )


def _compute_customer_counts(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the customer, churn flag and order counts per slice in a single scan."""
    sums = {"churn_flags": "churn_flag", "orders": "orders_count"}
    customers = ledger.groupBy(*by, "customer_id").agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    return customers.groupBy(*by).agg(
        F.greatest(F.count("customer_id"), F.lit(1)).alias("total_customers"),
        *(total(name).cast("double").alias(name) for name in sums),
    )


def _with_customer_rates(totals: DataFrame) -> DataFrame:
    retention = terms.retention_rate("churn_flags", "total_customers")
    avg_orders = F.col("orders") / F.col("total_customers")
    return totals.withColumns(
        {"retention_rate": retention, "avg_orders_per_customer": avg_orders}
    )


def compute_financial_kpis(
    ledger: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = tuple(DISPLAY_NAMES),
    rollups: Rollups | None = None,
) -> DataFrame:
    """Compute the KPIs in `names` (default: all twelve), overall or grouped by `by`, e.g. `["month_year"]`.

    Unlike the sliced measures, retention here subtracts churn flags rather than churned customers,
    variance is a mean of row ratios, and the loss ratio is 0 unless insurance revenue is positive.
    Pass precomputed `rollups` to avoid rescanning the ledger. They are ignored when `by` is set.
    """
    # Copy the slicer columns under aliases, because the KPIs also group by some of them internally.
    aliases = {f"_slice_{name}": name for name in by}
    ledger = terms.with_slicers(ledger).withColumns(
        {alias: F.col(name) for alias, name in aliases.items()}
    )
    rollups = None if by else rollups
    kpis = _compute_row_totals(
        rollups.days if rollups else ledger.withColumns(additive_kpi_terms()),
        list(aliases),
    )
    if set(names) <= _CUSTOMER_KPIS:
        kpis = _with_customer_rates(_compute_customer_counts(ledger, list(aliases)))
    elif not set(names) <= set(kpis.columns):
        customer_rollup = (
            rollups.customers
            if rollups
            else aggregate_by_customer(ledger, list(aliases), {})
        )
        partial_kpis = union_all(
            [kpis, _compute_customer_totals(customer_rollup, list(aliases))]
        )
        aggregates = (
            F.max(name).alias(name)
            for name in partial_kpis.columns
            if name not in aliases
        )
        kpis = _with_customer_rates(partial_kpis.groupBy(*aliases).agg(*aggregates))
    return kpis.select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()), *names
    )


def compute_imputation_impact(typed_ledger: DataFrame) -> DataFrame:
    """Compare each KPI of the cleaned ledger with and without null imputation.

    `typed_ledger` is the typed raw ledger before any imputation or deduplication.
    """
    deduplicated = stage(deduplicate_transactions(typed_ledger), "kept")
    variants = {
        "filled": fill_nulls(deduplicated, compute_fill_values(typed_ledger)),
        "unfilled": deduplicated,
    }
    kpi_values = union_all(
        compute_financial_kpis(abs_amounts(ledger)).unpivot([], None, "kpi", name)
        for name, ledger in variants.items()
    )
    return kpi_values.groupBy("kpi").agg(
        *(F.max(name).alias(name) for name in variants),
        (F.max("filled") - F.max("unfilled")).alias("difference"),
    )


def compute_regional_variance(ledger: DataFrame) -> DataFrame:
    """Compare each region's budget variance standard deviation with and without the regional risk KPI's join."""
    regions = (
        _aggregate_customer_regions(aggregate_by_customer(ledger, (), {}))
        .filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            moments.merge(F.col("paired")).alias("paired"),
            moments.merge(F.col("own")).alias("own"),
        )
    )
    return regions.select(
        "region",
        F.col("paired.n").alias("paired_count"),
        moments.sample_stddev(F.col("paired")).alias("paired_stddev"),
        F.col("own.n").alias("own_count"),
        moments.sample_stddev(F.col("own")).alias("own_stddev"),
    )


def compute_join_fanout(ledger: DataFrame) -> DataFrame:
    """Measure how much joining the fact table to the customer dimension inflates row counts and revenue per region."""
    sums = {"rows": F.lit(1), "revenue": F.col("revenue")}
    customer_window = Window.partitionBy("customer_id")
    return (
        _aggregate_customer_regions(aggregate_by_customer(ledger, (), sums), sums=sums)
        .withColumns(
            {
                f"joined_{name}": F.sum(name).over(customer_window)
                * F.col("dimension_rows")
                for name in sums
            }
        )
        .groupBy("region")
        .agg(
            F.sum("rows").alias("own_rows"),
            money_sum_or_zero("revenue").alias("own_revenue"),
            F.sum("joined_rows").alias("joined_rows"),
            money_sum_or_zero("joined_revenue").alias("joined_revenue"),
        )
        .withColumn("inflation", ratio(F.col("joined_rows"), F.col("own_rows")))
    )
