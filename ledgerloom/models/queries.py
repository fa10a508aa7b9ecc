"""Queries that run the models on a folder of input tables, writing models and quality reports to the shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import (
    anomalies,
    balancing,
    categories,
    churn,
    claims,
    customer_value,
    forecast,
    outliers,
    regressions,
    segments,
)
from ledgerloom.sources.scratch import persist_as_table, new_folder
from ledgerloom.sources.tables import read_table

# Default train/test split: models are trained on rows before this date and tested on the rest.
CUTOFF = date(2024, 7, 1)


def _read_posted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posted_transactions")


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score recent transactions with the probability of being flagged as churn."""
    return churn.predict_churn(
        _read_posted_transactions(spark, data_dir), cutoff, new_folder(spark, "churn")
    )


def predict_insurance_claims(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score recent insurance transactions with the probability and expected amount of a claim."""
    return claims.predict_claims(
        _read_posted_transactions(spark, data_dir), cutoff, new_folder(spark, "claims")
    )


def impute_category_learned(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the product category where it is missing, and for recent transactions as a holdout test."""
    return categories.impute_categories(
        _read_posted_transactions(spark, data_dir),
        cutoff,
        new_folder(spark, "categories"),
    )


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast six months of revenue per product category."""
    return forecast.publish_forecast(
        _read_posted_transactions(spark, data_dir),
        cutoff,
        new_folder(spark, "forecast"),
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and revenue."""
    return segments.segment_customers(
        _read_posted_transactions(spark, data_dir), new_folder(spark, "segments")
    )


def fit_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist a regression of actual spend on budget for each category and region."""
    return persist_as_table(
        regressions.fit_spend_regressions(_read_posted_transactions(spark, data_dir)),
        "spend-lines",
    )


def fit_discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on units sold for each category."""
    fact_sales, dim_product = (
        read_table(spark, data_dir, name) for name in ("fact_sales", "dim_product")
    )
    return regressions.discount_response(fact_sales, dim_product)


def trim_variance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's typical budget variance by iteratively removing outliers."""
    return outliers.trimmed_variance(_read_posted_transactions(spark, data_dir))


def rebalance_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale budgets to match actual spend totals by customer, category and month simultaneously."""
    return balancing.balance_budgets(_read_posted_transactions(spark, data_dir))


def expected_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a customer's expected future profit by segment, region and category."""
    return customer_value.expected_value(_read_posted_transactions(spark, data_dir))


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions for review by how anomalous their amounts and claims are."""
    return anomalies.rank_anomalies(_read_posted_transactions(spark, data_dir))
