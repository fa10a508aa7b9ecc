"""Customer analytics: attribute history, cohorts, revenue retention, ranking, and churn after claims.

Transactions are first aggregated per customer and day or month, so the size of each per-customer
window partition is bounded by the date range rather than by the transaction count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.dates import month_label, month_start, month_diff
from ledgerloom.functions.money import money_sum_or_zero, ratio, total
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.operators.series import fill_missing_months
from ledgerloom.sources.scratch import stage


def _assign_daily_versions(ledger: DataFrame) -> DataFrame:
    """Return the row count (`rows`), last row's attributes (`state`) and `version` per named customer and day."""
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    return (
        ledger.filter(terms.is_named_customer())
        .groupBy("customer_id", "date")
        .agg(
            F.max_by(F.struct(*terms.CUSTOMER_ATTRIBUTES), "line_no").alias("state"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "is_new", ~F.col("state").eqNullSafe(F.lag("state").over(customer_window))
        )
        .withColumn("version", F.count_if("is_new").over(customer_window).cast("int"))
    )


def build_attribute_history(ledger: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each named customer. `valid_from` is inclusive and `valid_to` is exclusive.

    The last row of a day determines that day's attributes, so each transaction matches exactly one version.
    """
    versions = (
        _assign_daily_versions(ledger)
        .groupBy("customer_id", "version", "state")
        .agg(F.min("date").alias("valid_from"), F.sum("rows").alias("transactions"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    return versions.select(
        "customer_id",
        "version",
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "transactions",
    )


def with_customer_version(ledger: DataFrame) -> DataFrame:
    """Add the customer `version` as of each transaction's date and overwrite the row's attributes with that version's.

    This point-in-time join returns one row per transaction, so amounts are safe to sum. Anonymous
    rows have a null version and keep their original attributes.
    """
    versions = stage(
        _assign_daily_versions(ledger).select(
            "customer_id", "date", "version", "state"
        ),
        "customer-days",
    )
    row_attributes = F.struct(*terms.CUSTOMER_ATTRIBUTES)
    return (
        lookup_join(ledger, versions, ["customer_id", "date"])
        .withColumns(
            {
                name: F.coalesce("state", row_attributes)[name]
                for name in terms.CUSTOMER_ATTRIBUTES
            }
        )
        .select(*ledger.columns, "version")
    )


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute active customers, cumulative churn and revenue by month for each monthly cohort of named customers."""
    customer_window = Window.partitionBy("customer_id")
    customer_months = (
        ledger.filter(terms.is_named_customer())
        .groupBy("customer_id", month_start("date").alias("month"))
        .agg(
            F.bool_or(terms.is_churn()).alias("churned"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "cohort": F.min("month").over(customer_window),
                "first_churn": F.min(F.when(F.col("churned"), F.col("month"))).over(
                    customer_window
                ),
            }
        )
    )
    cohort_months = customer_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"),
        F.count_if(F.col("first_churn") == F.col("month")).alias("newly_churned"),
        money_sum_or_zero("revenue").alias("revenue"),
    )
    last_month = ledger.agg(month_start(F.max("date"))).scalar()
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return (
        fill_missing_months(
            cohort_months,
            ["cohort"],
            cohort_months.columns[2:],
            F.col("cohort"),
            last_month,
        )
        .withColumns(
            {
                "cohort_size": F.first("active_customers").over(cohort_window),
                "churned_customers": F.sum("newly_churned").over(cohort_window),
            }
        )
        .select(
            month_label("cohort").alias("cohort"),
            month_diff("month", "cohort").alias("months_since"),
            "cohort_size",
            "active_customers",
            "churned_customers",
            terms.retention_rate(customers="cohort_size").alias("retention_rate"),
            "revenue",
        )
    )


def compute_revenue_bridge(ledger: DataFrame) -> DataFrame:
    """Compute the quarter-over-quarter revenue bridge per product category for named customers.

    `current_revenue` is `prior_revenue` plus new, returning and `expansion` revenue, minus `contraction` and
    `lost_revenue`. A customer with any transaction counts as active, even without revenue.
    `revenue_retention` is retained customers' current revenue over prior revenue, or null unless that is positive.
    """
    named_rows = ledger.filter(terms.is_named_customer())
    quarter_index = F.year("date") * 4 + F.quarter("date") - 1
    period, revenue, current, prior = map(F.col, ("period", "revenue", "now", "before"))
    window = Window.partitionBy("customer_id", "product_category").orderBy("period")
    customer_quarters = (
        named_rows.groupBy(
            "customer_id", "product_category", quarter_index.alias("period")
        )
        .agg(total("revenue").alias("revenue"))
        .withColumns(
            {
                "is_first": F.lag(period).over(window).isNull(),
                "before": F.when(
                    F.lag(period).over(window) == period - 1,
                    F.lag(revenue).over(window),
                ),
                "stays": F.lead(period).over(window) == period + 1,
            }
        )
        # If a customer is inactive in the next quarter, add a row to record the lost revenue in that quarter.
        .withColumn(
            "is_loss",
            F.explode(
                F.when(F.col("stays"), F.lit([False])).otherwise(F.lit([False, True]))
            ),
        )
        .withColumns(
            {
                "period": period + F.col("is_loss").cast("int"),
                "now": F.when(~F.col("is_loss"), revenue),
                "before": F.when(F.col("is_loss"), revenue).otherwise(prior),
            }
        )
    )
    components = {
        "prior_revenue": prior,
        "new_revenue": F.when(F.col("is_first"), current),
        "returning_revenue": F.when(prior.isNull() & ~F.col("is_first"), current),
        "expansion": F.when(current > prior, current - prior),
        "contraction": F.when(current < prior, prior - current),
        "lost_revenue": F.when(current.isNull(), prior),
        "current_revenue": current,
    }
    retention = F.when(
        total(prior) > 0, ratio(total(F.when(prior.isNotNull(), current)), total(prior))
    )
    return (
        customer_quarters.filter(
            period <= named_rows.agg(F.max(quarter_index)).scalar()
        )
        .groupBy(
            "product_category",
            F.floor(period / 4).cast("int").alias("year"),
            (period % 4 + 1).alias("quarter"),
        )
        .agg(
            *(
                money_sum_or_zero(amount).alias(name)
                for name, amount in components.items()
            ),
            retention.alias("revenue_retention"),
        )
    )


def rank_customers_by_profit(ledger: DataFrame) -> DataFrame:
    """Rank all named customers by profit and compute their cumulative share of total positive profit."""
    customers = stage(
        ledger.filter(terms.is_named_customer())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transactions"),
            money_sum_or_zero("revenue").alias("revenue"),
            money_sum_or_zero(terms.profit()).alias("profit"),
        ),
        "customers",
    )
    gain = F.greatest("profit", F.lit(0))
    ranked = aggregate_preceding(
        customers,
        [],
        [F.desc("profit"), "customer_id"],
        sums={"ahead": F.lit(1), "gain_ahead": gain},
    )
    return ranked.select(
        *customers.columns,
        (F.col("ahead") + 1).alias("position"),
        ratio(F.col("gain_ahead") + gain, customers.agg(F.sum(gain)).scalar()).alias(
            "cumulative_share"
        ),
    )


def compute_churn_after_claims(ledger: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Compute the share of insurance transactions followed by churn within `horizon_days`, by segment and claim status.

    Transactions too recent to have a full observation period are excluded.
    """
    date = F.col("date")
    customer_days = (
        ledger.filter(
            terms.is_named_customer() & (terms.is_insurance() | terms.is_churn())
        )
        .groupBy("customer_id", date, "segment", terms.is_claim().alias("claimed"))
        .agg(
            F.count_if(terms.is_insurance()).alias("rows"),
            F.bool_or(terms.is_churn()).alias("churned"),
        )
    )
    lookahead_window = (
        Window.partitionBy("customer_id")
        .orderBy(-F.unix_date(date))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_churn_date = F.min(F.when(F.col("churned"), date)).over(lookahead_window)
    pre_churn_count = F.when(F.col("wait") <= horizon_days, F.col("rows"))
    return (
        customer_days.withColumn("wait", F.datediff(next_churn_date, date))
        .filter(
            (F.col("rows") > 0)
            & (F.date_add(date, horizon_days) <= ledger.agg(F.max(date)).scalar())
        )
        .groupBy("segment", "claimed")
        .agg(
            F.sum("rows").alias("transactions"),
            total(pre_churn_count).alias("followed_by_churn"),
            (total(pre_churn_count) / F.sum("rows")).alias("churn_share"),
            (F.sum(pre_churn_count * F.col("wait")) / F.sum(pre_churn_count)).alias(
                "mean_days_to_churn"
            ),
        )
    )
