"""The dashboard's star schema: one fact table and three dimensions joined on natural keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.dashboard.rollups import Rollups
from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import total
from ledgerloom.ledger.repairs import parse_edited_amounts
from ledgerloom.ledger.schema import AMOUNT_COLUMNS, LEDGER_COLUMNS, RISK_CATEGORIES
from ledgerloom.operators.joins import union_all


class StarSchema(NamedTuple):
    """The fact and dimension tables. Field names match the output table names."""

    fact_transactions: DataFrame
    dim_customers: DataFrame
    dim_date: DataFrame
    dim_products: DataFrame

    def row_counts(self) -> DataFrame:
        """Return each table's row count as a control total for downstream loads."""
        return union_all(
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in self._asdict().items()
        )


def fact_transactions(ledger_df: DataFrame) -> DataFrame:
    """Build the fact table: every ledger row without customer attributes, plus profit and budget variance."""
    fact_cols = [
        name
        for name in ("line_no", *LEDGER_COLUMNS)
        if name in ledger_df.columns and name not in terms.CUSTOMER_ATTRIBUTES
    ]
    fact_df = ledger_df.select(
        *fact_cols,
        terms.profit().alias("profit"),
        terms.variance().alias("variance"),
        terms.variance_pct().alias("variance_pct"),
    )
    return fact_df.withColumns(
        {
            name: F.col(name).cast("double")
            for name in (*AMOUNT_COLUMNS, "profit", "variance")
        }
    )


def dim_customers(ledger_df: DataFrame) -> DataFrame:
    """Return the distinct attribute combinations per customer. A customer ID may have multiple rows."""
    return ledger_df.select("customer_id", *terms.CUSTOMER_ATTRIBUTES).distinct()


def dim_date(ledger_df: DataFrame) -> DataFrame:
    """Return the distinct dates with their calendar attributes. Dates without transactions are omitted."""
    return (
        ledger_df.select("date")
        .distinct()
        .withColumns(
            {
                "day": F.dayofmonth("date"),
                "month": F.month("date"),
                "year": F.year("date"),
                "quarter": F.quarter("date"),
                "month_year": month_label("date"),
            }
        )
    )


def dim_products(
    ledger_df: DataFrame, risk_categories: Sequence[str] = RISK_CATEGORIES
) -> DataFrame:
    """Return the distinct product categories, each classified as a risk or transactional product."""
    return (
        ledger_df.select("product_category")
        .distinct()
        .withColumn("product_type", terms.product_type(risk_categories))
    )


def join_fact_to_customers(fact_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Join each customer dimension row to the fact totals for its customer ID.

    The relationship is many-to-many, so the fact table is pre-aggregated by customer to avoid join fan-out.
    A customer with multiple dimension rows has the same totals on each.
    """
    totals_df = fact_df.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        *(total(name).alias(name) for name in ("revenue", "profit", "variance")),
    )
    return customers_df.join(totals_df, "customer_id")


def build_star(ledger_df: DataFrame, rollups: Rollups | None = None) -> StarSchema:
    """Build the star schema from a cleaned ledger, whose amounts may still be strings.

    If `rollups` is provided, the dimensions are built from it and only the fact table scans the ledger.
    """
    ledger_df = parse_edited_amounts(ledger_df)
    daily_df, customers_df = rollups or (ledger_df, ledger_df)
    return StarSchema(
        fact_transactions(ledger_df),
        dim_customers(customers_df),
        dim_date(daily_df),
        dim_products(daily_df),
    )
