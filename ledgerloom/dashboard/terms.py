"""Shared business definitions for the dashboard, as column expressions over a typed ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import ratio, ratio_or_zero
from ledgerloom.ledger.schema import ANONYMOUS, INSURANCE, RISK_CATEGORIES

CUSTOMER_ATTRIBUTES = ("segment", "region", "country")


def profit() -> Column:
    """Return revenue minus cost."""
    return F.col("revenue") - F.col("cost")


def variance() -> Column:
    """Return actual spend minus budget. Positive values indicate overspending."""
    return F.col("actual_amount") - F.col("budget_amount")


def variance_pct() -> Column:
    """Return the variance as a fraction of the budget, or null if the budget is 0."""
    return ratio(variance(), F.col("budget_amount"))


def product_type(risk_categories: Sequence[str] = RISK_CATEGORIES) -> Column:
    """Classify the product category as risk or transactional. Unknown categories are transactional."""
    is_risk = F.col("product_category").isin(*risk_categories)
    return F.when(is_risk, "Risk Products").otherwise("Transactional Products")


def is_insurance() -> Column:
    """Check whether the product category is exactly Insurance."""
    return F.col("product_category") == INSURANCE


def insurance_amount(amount_col: str) -> Column:
    """Return the amount for insurance rows and null for all others."""
    return F.when(is_insurance(), F.col(amount_col))


def is_churn() -> Column:
    """Check whether the churn flag is 1. Other non-zero values are data entry errors."""
    return F.col("churn_flag") == 1


def sightings() -> Column:
    """Explode to false for every row, plus true for churn rows, so one aggregation counts all and churned customers."""
    return F.explode(F.when(is_churn(), F.lit([False, True])).otherwise(F.lit([False])))


def is_claim() -> Column:
    """Check whether a claim was made."""
    return F.col("claim_flag") == 1


def is_named_customer() -> Column:
    """Check whether the customer ID differs from the anonymous placeholder."""
    return F.col("customer_id") != ANONYMOUS


def retention_rate(
    churned: str = "churned_customers", customers: str = "customers"
) -> Column:
    """Compute the fraction of customers retained from the churned and total customer count columns."""
    return 1 - ratio_or_zero(F.col(churned), F.col(customers))


def loss_ratio(
    claims: str = "insurance_claims", revenue: str = "insurance_revenue"
) -> Column:
    """Compute claims divided by premiums from two aggregated columns."""
    return ratio_or_zero(F.col(claims), F.col(revenue))


def budget_variance_pct(
    actual: str = "total_actual", budget: str = "total_budget"
) -> Column:
    """Compute variance as a fraction of the budget from two aggregated columns."""
    return ratio_or_zero(F.col(actual) - F.col(budget), F.col(budget))


def with_slicers(ledger_df: DataFrame) -> DataFrame:
    """Add the date and product attributes that the dashboard slices by, without joining their dimensions."""
    return ledger_df.withColumns(
        {
            "year": F.year("date"),
            "quarter": F.quarter("date"),
            "month": F.month("date"),
            "month_year": month_label("date"),
            "product_type": product_type(),
        }
    )
