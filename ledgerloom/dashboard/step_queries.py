"""Standalone queries over the posted ledger for each star schema step and each KPI. No output is written.

A dashboard tile can refresh from one query without computing the others.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.dashboard.kpis import compute_financial_kpis
from ledgerloom.dashboard.star import StarSchema, build_star, join_fact_to_customers
from ledgerloom.ledger.schema import INSURANCE
from ledgerloom.sources.tables import read_table


def _load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return build_star(read_table(spark, data_dir, "posted_transactions"))


def _load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_star(spark, data_dir).fact_transactions


def _compute_kpi(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return compute_financial_kpis(
        read_table(spark, data_dir, "posted_transactions"), names=[name]
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the four star schema tables."""
    return _load_star(spark, data_dir).row_counts()


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table without its derived columns."""
    return _load_fact(spark, data_dir).drop("profit", "variance", "variance_pct")


def fact_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's revenue, cost and profit."""
    return _load_fact(spark, data_dir).select("line_no", "revenue", "cost", "profit")


def fact_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's budget, actual amount and budget variance."""
    return _load_fact(spark, data_dir).select(
        "line_no", "budget_amount", "actual_amount", "variance"
    )


def fact_variance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's variance as a fraction of its budget."""
    return _load_fact(spark, data_dir).select(
        "line_no", "budget_amount", "variance", "variance_pct"
    )


def filter_category(
    spark: SparkSession, data_dir: str, category: str = INSURANCE
) -> DataFrame:
    """Filter the fact table by exact category match. Defaults to insurance, which the loss ratio uses."""
    fact_df = _load_fact(spark, data_dir)
    return fact_df.filter(fact_df["product_category"] == category)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct attribute combinations per customer."""
    return _load_star(spark, data_dir).dim_customers


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates."""
    return dim_date(spark, data_dir).select("date")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates with their calendar attributes."""
    return _load_star(spark, data_dir).dim_date


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return dim_products(spark, data_dir).select("product_category")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories, each classified as a risk or transactional product."""
    return _load_star(spark, data_dir).dim_products


def join_fact_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer dimension row to the fact totals for its customer ID."""
    star = _load_star(spark, data_dir)
    return join_fact_to_customers(star.fact_transactions, star.dim_customers)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue."""
    return _compute_kpi(spark, data_dir, "total_revenue")


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cost."""
    return _compute_kpi(spark, data_dir, "total_cost")


def total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total profit over rows where both revenue and cost are non-null."""
    return _compute_kpi(spark, data_dir, "total_profit")


def total_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total budget."""
    return _compute_kpi(spark, data_dir, "total_budget")


def total_actual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total actual spend."""
    return _compute_kpi(spark, data_dir, "total_actual_spend")


def avg_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average budget variance per transaction."""
    return _compute_kpi(spark, data_dir, "avg_budget_variance")


def avg_budget_variance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average variance-to-budget ratio per transaction, excluding zero budgets."""
    return _compute_kpi(spark, data_dir, "avg_budget_variance_pct")


def insurance_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insurance claims divided by insurance revenue, or 0 if that revenue is not positive."""
    return _compute_kpi(spark, data_dir, "loss_ratio")


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers, with a minimum of 1. All anonymous customers count as one."""
    return _compute_kpi(spark, data_dir, "total_customers")


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention as one minus churn flags per customer. The result can be negative."""
    return _compute_kpi(spark, data_dir, "retention_rate")


def avg_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of orders per distinct customer."""
    return _compute_kpi(spark, data_dir, "avg_orders_per_customer")


def regional_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of budget variance for each region's customers, averaged across regions."""
    return _compute_kpi(spark, data_dir, "regional_risk_exposure")
