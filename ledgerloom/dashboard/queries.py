"""Dashboard queries over a directory of input tables. Persisted outputs are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.dashboard import (
    budgets,
    customers,
    kpis,
    measures,
    sketches,
    star,
    trends,
)
from ledgerloom.ledger.cleaning import split_valid_and_rejected
from ledgerloom.operators.sizing import ensure_parallelism
from ledgerloom.sources.csv_files import write_csv
from ledgerloom.sources.scratch import persist_as_table, new_folder
from ledgerloom.sources.tables import read_table


def _read_posted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posted_transactions")


def star_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction fact table as CSV, with profit and budget variance on every row."""
    fact_df = star.fact_transactions(
        ensure_parallelism(_read_posted_ledger(spark, data_dir), "line_no")
    )
    return write_csv(fact_df, new_folder(spark, "fact-transactions"))


def star_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension as CSV."""
    return write_csv(
        star.dim_customers(_read_posted_ledger(spark, data_dir)),
        new_folder(spark, "dim-customers"),
    )


def star_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension as CSV."""
    return write_csv(
        star.dim_date(_read_posted_ledger(spark, data_dir)),
        new_folder(spark, "dim-date"),
    )


def star_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension as CSV."""
    return write_csv(
        star.dim_products(_read_posted_ledger(spark, data_dir)),
        new_folder(spark, "dim-products"),
    )


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve KPIs for the posted ledger without exporting them."""
    return kpis.compute_financial_kpis(_read_posted_ledger(spark, data_dir))


def monthly_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the twelve KPIs for every month of the ledger."""
    return persist_as_table(
        kpis.compute_financial_kpis(
            _read_posted_ledger(spark, data_dir), ["month_year"]
        ),
        "monthly-kpis",
    )


def kpi_imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of imputed values on each KPI of the open ledger."""
    valid_df, _ = split_valid_and_rejected(
        read_table(spark, data_dir, "raw_transactions").drop("notes")
    )
    return kpis.compute_imputation_impact(valid_df)


def regional_variance_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of budget variance per region, as used by the regional risk KPI."""
    return kpis.compute_regional_variance(_read_posted_ledger(spark, data_dir))


def customer_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fan-out in the fact-to-customer join inflates each region's row count and revenue."""
    return kpis.compute_join_fanout(_read_posted_ledger(spark, data_dir))


def measure_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insurance loss ratio by month, region and category."""
    return measures.loss_ratio(
        _read_posted_ledger(spark, data_dir),
        ["month_year", "region", "product_category"],
    )


def measure_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by quarter, segment and country."""
    return measures.retention_rate(
        _read_posted_ledger(spark, data_dir), ["year", "quarter", "segment", "country"]
    )


def measure_budget_variance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative budget variance by month, product type and region."""
    return measures.budget_variance_pct(
        _read_posted_ledger(spark, data_dir), ["month_year", "product_type", "region"]
    )


def dashboard_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the measure cube over year, segment, region and category."""
    return persist_as_table(
        measures.build_measure_cube(_read_posted_ledger(spark, data_dir)),
        "measure-cube",
    )


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit per category and region, with YTD total, moving average and year-over-year growth."""
    return trends.compute_profit_trend(_read_posted_ledger(spark, data_dir))


def late_posting_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving rows changed each month's revenue and profit after its close."""
    return trends.compute_restatements(_read_posted_ledger(spark, data_dir))


def rolling_dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention and loss ratio per region over a trailing 90-day window."""
    return trends.compute_rolling_measures(_read_posted_ledger(spark, data_dir))


def top_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten transactions with the largest budget overruns per region and quarter."""
    return budgets.get_top_overruns(_read_posted_ledger(spark, data_dir))


def budget_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each region and category exhausted its annual budget."""
    return budgets.compute_burn_down(_read_posted_ledger(spark, data_dir))


def approx_variance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of budget variance per region and category."""
    return budgets.estimate_variance_percentiles(_read_posted_ledger(spark, data_dir))


def spend_first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the leading digits of each region's spend against Benford's law to identify audit targets."""
    return budgets.run_benford_test(_read_posted_ledger(spark, data_dir))


def sample_spend_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of 200 points per year, with probability proportional to spend."""
    return budgets.draw_audit_sample(_read_posted_ledger(spark, data_dir))


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the customer dimension as an effective-dated history."""
    return persist_as_table(
        customers.build_attribute_history(_read_posted_ledger(spark, data_dir)),
        "customer-history",
    )


def join_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the single customer version valid on its date (point-in-time join)."""
    return customers.with_customer_version(_read_posted_ledger(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly customer cohort over subsequent months."""
    return customers.compute_cohort_retention(_read_posted_ledger(spark, data_dir))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's quarterly revenue change by new, returning, expanding, contracting and lost customers."""
    return customers.compute_revenue_bridge(_read_posted_ledger(spark, data_dir))


def customer_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit and measure profit concentration."""
    return customers.rank_customers_by_profit(_read_posted_ledger(spark, data_dir))


def churn_after_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn within 90 days of insurance transactions with and without a claim."""
    return customers.compute_churn_after_claims(_read_posted_ledger(spark, data_dir))


def approx_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly customer sketches and use them to estimate monthly, yearly and all-time retention."""
    sketches_df = persist_as_table(
        sketches.build_monthly_customer_sketches(_read_posted_ledger(spark, data_dir)),
        "customer-sketches",
    )
    return sketches.estimate_retention_by_period(sketches_df)
