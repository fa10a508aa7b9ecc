"""Time series measures: profit trends, restatements and rolling windows."""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.dates import month_label, month_start
from ledgerloom.functions.money import money_sum_or_zero, ratio, total
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.operators.series import fill_missing_months
from ledgerloom.sources.scratch import literal_table


def compute_profit_trend(
    ledger_df: DataFrame, group_cols: Sequence[str] = ("product_category", "region")
) -> DataFrame:
    """Compute monthly profit over the full date range, with YTD total, moving average and year-over-year growth."""
    monthly_df = ledger_df.groupBy(*group_cols, month_start("date").alias("month")).agg(
        money_sum_or_zero("revenue").alias("revenue"),
        money_sum_or_zero(terms.profit()).alias("profit"),
    )
    month_range = ledger_df.agg(
        F.array(month_start(F.min("date")), month_start(F.max("date")))
    ).scalar()
    filled_df = fill_missing_months(
        monthly_df, group_cols, ["revenue", "profit"], month_range[0], month_range[1]
    )

    month_window = Window.partitionBy(*group_cols).orderBy("month")
    profit_sum_3m = (
        F.col("profit")
        + F.lag("profit", 1).over(month_window)
        + F.lag("profit", 2).over(month_window)
    )
    prior_year_profit = F.col("profit_prior_year")
    return filled_df.select(
        *group_cols,
        month_label("month").alias("month_year"),
        "revenue",
        "profit",
        F.sum("profit")
        .over(Window.partitionBy(*group_cols, F.year("month")).orderBy("month"))
        .alias("profit_ytd"),
        (profit_sum_3m.cast("double") / 3).alias("profit_avg_3m"),
        F.lag("profit", 12).over(month_window).alias("profit_prior_year"),
    ).withColumn(
        "profit_growth",
        ratio(F.col("profit") - prior_year_profit, F.abs(prior_year_profit)),
    )


def _find_month_start_lines(
    ledger_df: DataFrame, opening_fraction: float
) -> list[tuple[date, int]]:
    """Return `(month, line_no)` where each month first exceeds `opening_fraction` of a typical month's row count.

    Months that never exceed the threshold, or have fewer than two rows, are omitted.
    """
    # Both collect() calls return at most one row per calendar month.
    row_counts = sorted(
        count for _, count in ledger_df.groupBy("month").count().collect()
    )
    typical_count = next(
        (
            count
            for count, cumulative in zip(row_counts, accumulate(row_counts))
            if 2 * cumulative >= sum(row_counts)
        ),
        0,
    )
    lines_df = ledger_df.select("month", "line_no")
    ranked_df = aggregate_preceding(
        lines_df, ["month"], ["line_no"], sums={"earlier": F.lit(1)}
    )
    return (
        ranked_df.filter(
            F.col("earlier") == max(int(opening_fraction * typical_count), 1)
        )
        .select("month", "line_no")
        .collect()
    )


def compute_restatements(
    ledger_df: DataFrame, opening_fraction: float = 0.02
) -> DataFrame:
    """Compute each month's revenue and profit at close, and the adjustments from late-arriving rows.

    A month closes once a later month has more than `opening_fraction` of a typical month's row count, and at
    least two rows. This threshold prevents a few misdated rows from closing a month.
    """
    ledger_df = ledger_df.withColumn("month", month_start("date"))
    month_start_lines = sorted(
        _find_month_start_lines(ledger_df, opening_fraction), reverse=True
    )
    cutoff_lines = accumulate((start_line for _, start_line in month_start_lines), min)
    cutoffs_df = literal_table(
        ledger_df.sparkSession,
        zip((month for month, _ in month_start_lines[1:]), cutoff_lines, strict=False),
        "month date, closed_at bigint",
    )
    is_late = F.coalesce(F.col("line_no") > F.col("closed_at"), F.lit(False))
    return (
        lookup_join(ledger_df, cutoffs_df, ["month"])
        .groupBy("month")
        .agg(
            F.count_if(~is_late).alias("rows_at_close"),
            F.count_if(is_late).alias("late_rows"),
            money_sum_or_zero(F.when(~is_late, F.col("revenue"))).alias(
                "revenue_at_close"
            ),
            money_sum_or_zero(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
            money_sum_or_zero(F.when(~is_late, terms.profit())).alias(
                "profit_at_close"
            ),
            money_sum_or_zero(F.when(is_late, terms.profit())).alias("late_profit"),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "month_year")
        .withColumn(
            "revenue_restated_pct",
            ratio(F.col("late_revenue"), F.abs("revenue_at_close")),
        )
    )


def compute_rolling_measures(
    ledger_df: DataFrame, group_cols: Sequence[str] = ("region",), days: int = 90
) -> DataFrame:
    """Compute exact customer count, retention and loss ratio over the trailing `days` for each transaction date.

    To avoid exploding rows into every window, each customer-day emits a +1 delta, then a -1 when it leaves
    the window or the customer's next active day supersedes it. A running sum of the deltas gives the
    distinct count. Every window partition holds at most one row per calendar day.
    """
    customer_days_df = ledger_df.groupBy(*group_cols, "customer_id", "date").agg(
        F.bool_or(terms.is_churn()).cast("int").alias("churned"),
        F.sum(terms.insurance_amount("claim_amount")).alias("insurance_claims"),
        F.sum(terms.insurance_amount("revenue")).alias("insurance_revenue"),
    )
    date_col = F.col("date")
    churned = F.col("churned")
    lookahead_window = (
        Window.partitionBy(*group_cols, "customer_id")
        .orderBy(date_col.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = customer_days_df.withColumns(
        {
            "counted_until": F.least(
                F.date_add(date_col, days), F.min(date_col).over(lookahead_window)
            ),
            "churned_until": F.least(
                F.date_add(date_col, days),
                F.min(F.when(churned == 1, date_col)).over(lookahead_window),
            ),
        }
    )

    def build_delta(day_col: str, customer_delta: int, churned_delta: Column) -> Column:
        return F.struct(
            F.col(day_col).alias("day"),
            F.lit(customer_delta).alias("customers"),
            churned_delta.alias("churned_customers"),
        )

    deltas = F.array(
        build_delta("date", 1, churned),
        build_delta("counted_until", -1, F.lit(0)),
        build_delta("churned_until", 0, -churned),
    )
    count_cols = ("customers", "churned_customers")
    amount_cols = ("insurance_claims", "insurance_revenue")
    is_transaction = F.col("customers") == 1
    daily_df = (
        intervals_df.select(*group_cols, *amount_cols, F.inline(deltas))
        .groupBy(*group_cols, F.col("day").alias("date"))
        .agg(
            F.bool_or(is_transaction).alias("has_rows"),
            *(total(name).alias(name) for name in count_cols),
            *(
                total(F.when(is_transaction, F.col(name))).alias(name)
                for name in amount_cols
            ),
        )
        .withColumn("day_number", F.unix_date(date_col))
    )
    running_window = Window.partitionBy(*group_cols).orderBy("day_number")
    return (
        daily_df.withColumns(
            {name: F.sum(name).over(running_window) for name in count_cols}
            | {
                name: F.sum(name).over(running_window.rangeBetween(1 - days, 0))
                for name in amount_cols
            }
        )
        .filter("has_rows")
        .select(
            *group_cols,
            date_col,
            *count_cols,
            terms.retention_rate().alias("retention_rate"),
            terms.loss_ratio().alias("loss_ratio"),
        )
    )
