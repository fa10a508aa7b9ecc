"""Year-over-year daily sales report that scans only the relevant month partitions of a published warehouse."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.errors import InputError
from ledgerloom.functions.money import MONEY_TYPE, money_sum_or_zero, total
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.plans.layout import in_date_range, read_layout
from ledgerloom.sources.files import require_input
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.warehouse.schema import FACT

# Use whole weeks so that each day is compared with the same weekday in the prior year.
_YEAR_OVER_YEAR_OFFSET = timedelta(weeks=52)


def published_sales(
    spark: SparkSession, location: str, *periods: tuple[date, date]
) -> DataFrame:
    """Return published sales in the given inclusive date ranges, with `date` joined from `dim_date`.

    Each period is resolved to a date key range through `dim_date`, enabling partition pruning and data skipping.
    """
    for name in (FACT, "dim_date"):
        require_input(spark, f"{location}/{name}")
    period_filters = [F.col("date").between(*period) for period in periods]
    dim_date_df = spark.read.schema(SCHEMAS["dim_date"]).parquet(f"{location}/dim_date")
    dates_df = dim_date_df.filter(reduce(or_, period_filters)).select(
        "date_key", "date"
    )
    date_keys = [
        F.when(period_filter, F.col("date_key")) for period_filter in period_filters
    ]
    key_ranges = dates_df.agg(
        *(F.array(F.min(key), F.max(key)) for key in date_keys)
    ).first()
    date_filter = reduce(
        or_,
        (in_date_range(start, end) for start, end in key_ranges if start is not None),
        F.lit(False),
    )
    sales_df = (
        read_layout(spark, f"{location}/{FACT}").filter(date_filter).drop("month_key")
    )
    return lookup_join(sales_df, dates_df, ["date_key"], "inner")


def daily_sales(
    spark: SparkSession, location: str, start_date: date, end_date: date
) -> DataFrame:
    """Return daily row and product counts, net sales and profit, plus net sales to date and 52 weeks earlier.

    `location` is the published warehouse path. Days with no sales or outside `dim_date` are zero-filled.
    """
    if end_date < start_date:
        raise InputError(
            f"the period ends on {end_date}, before its first day {start_date}"
        )
    daily_df = (
        published_sales(
            spark,
            location,
            (start_date, end_date),
            (start_date - _YEAR_OVER_YEAR_OFFSET, end_date - _YEAR_OVER_YEAR_OFFSET),
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_key").alias("products"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("profit").alias("profit"),
        )
        # Emit each day at its own date and 52 weeks later, so one scan gives both current and prior-year values.
        .withColumn("days_later", F.explode(F.lit([0, _YEAR_OVER_YEAR_OFFSET.days])))
        .withColumn("date", F.date_add("date", F.col("days_later")))
    )
    offsets_df = spark.range((end_date - start_date).days + 1)
    date_spine_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )
    is_current_period = F.col("days_later") == 0
    report_df = (
        union_all(
            [
                daily_df.filter(F.col("date").between(start_date, end_date)),
                date_spine_df,
            ]
        )
        .groupBy("date")
        .agg(
            *(
                total(F.when(is_current_period, F.col(name))).alias(name)
                for name in ("row_count", "products")
            ),
            *(
                money_sum_or_zero(F.when(is_current_period, F.col(name))).alias(name)
                for name in ("net_sales", "profit")
            ),
            money_sum_or_zero(F.when(~is_current_period, F.col("net_sales"))).alias(
                "prior_net_sales"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day of the period.
    running_total = (
        F.sum("net_sales")
        .over(Window.orderBy("date"))
        .cast(MONEY_TYPE)
        .alias("net_sales_to_date")
    )
    return report_df.select(
        "date",
        "row_count",
        "products",
        "net_sales",
        "profit",
        running_total,
        "prior_net_sales",
    )
