"""Approximate retention for any period from monthly HyperLogLog sketches, without rescanning the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.dates import month_label

# HyperLogLog with 2**15 buckets: at most 32 KiB per sketch, and a standard error of 0.6%.
SKETCH_LG_K = 15


def build_monthly_customer_sketches(ledger_df: DataFrame) -> DataFrame:
    """Build mergeable sketches of all customers and churned customers per region and month."""
    # Sketches ignore empty strings, so hash the ID to count an empty customer ID like any other.
    customer_hash = F.xxhash64("customer_id")
    return ledger_df.groupBy("region", month_label("date").alias("month_year")).agg(
        F.hll_sketch_agg(customer_hash, SKETCH_LG_K).alias("customers"),
        F.hll_sketch_agg(F.when(terms.is_churn(), customer_hash), SKETCH_LG_K).alias(
            "churned_customers"
        ),
    )


def estimate_retention_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate customer counts and retention per region for each month, each year and all time (`all`)."""
    periods = F.array("month_year", F.substring("month_year", 1, 4), F.lit("all"))
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    churned_count = F.hll_sketch_estimate(F.hll_union_agg("churned_customers"))
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            customer_count.alias("customers"),
            F.least(churned_count, customer_count).alias("churned_customers"),
        )
        .withColumn("retention_rate", terms.retention_rate())
    )
