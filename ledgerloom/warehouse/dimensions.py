"""Derive new dimension members from a sales feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, timestamp_ntz_literal
from ledgerloom.operators.joins import join_null_safe, prefilter_by_keys
from ledgerloom.operators.ordering import number_rows
from ledgerloom.operators.screening import accepted, with_reasons
from ledgerloom.sources.scratch import stage
from ledgerloom.warehouse.schema import (
    DEFAULT_TO_LOAD_TIME,
    DIMENSION_KEYS,
    MAX_LENGTHS,
    NATURAL_KEYS,
    is_too_long,
    value_violations,
)

# Use a lookup instead of date_format, which converts through the session time zone and may hit a skipped day.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Build date dimension rows from a `date` column. Weeks start on Sunday (day 1)."""
    date = F.col("date")
    return dates_df.select(
        (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date))
        .cast("bigint")
        .alias("date_key"),
        date,
        F.dayofmonth(date).alias("day"),
        F.month(date).alias("month_number"),
        F.date_format(month_start(date), "MMMM").alias("month_name"),
        F.quarter(date).alias("quarter"),
        F.year(date).alias("year"),
        F.dayofweek(date).alias("day_of_week"),
        F.element_at(F.lit(list(WEEKDAYS)), F.dayofweek(date)).alias(
            "day_of_week_name"
        ),
        F.dayofweek(date).isin(1, 7).alias("is_weekend"),
    )


def missing_days(dim_date_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the rows needed to make the date dimension contiguous and cover every sale date in the feed."""
    existing_df = dim_date_df.select("date")
    date_range_df = existing_df.union(feed_df.select("sale_date")).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    return build_date_dimension(
        date_range_df.select(F.explode(F.sequence("first", "last")).alias("date")).join(
            existing_df, "date", "left_anti"
        )
    )


def new_members(
    dim_name: str, dim_df: DataFrame, feed_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Return the rows to insert into the date, product, segment or country dimension for a feed.

    Surrogate keys continue from the current maximum, in order of first appearance. Each string attribute takes
    the first value in the feed within its length limit; members whose natural key is too long are skipped.
    """
    if dim_name == "dim_date":
        return missing_days(dim_df, feed_df)
    surrogate_key = DIMENSION_KEYS[dim_name]
    natural_keys = NATURAL_KEYS[dim_name]
    attribute_columns = [
        column
        for column in dim_df.columns
        if column in MAX_LENGTHS and column not in natural_keys
    ]

    def get_first_valid_value(column: str) -> Column:
        return F.min_by(column, F.when(~is_too_long(column), F.col("feed_id"))).alias(
            column
        )

    incoming_df = (
        accepted(
            with_reasons(feed_df, value_violations(natural_keys[:1], natural_keys))
        )
        .groupBy(*natural_keys)
        .agg(
            F.min("feed_id").alias("first_feed_id"),
            *map(get_first_valid_value, attribute_columns),
        )
    )
    existing_df = prefilter_by_keys(
        dim_df.select(*natural_keys), feed_df, natural_keys
    ).distinct()
    new_members_df = stage(
        join_null_safe(incoming_df, existing_df, natural_keys, "left_anti"),
        "new-members",
    )
    if new_members_df.isEmpty():
        return dim_df.limit(0)
    max_key = dim_df.agg(F.max(surrogate_key)).first()[0]
    return (
        number_rows(
            new_members_df, ["first_feed_id"], surrogate_key, start=(max_key or 0) + 1
        )
        .withColumns(
            dict.fromkeys(DEFAULT_TO_LOAD_TIME, timestamp_ntz_literal(load_time))
        )
        .select(*dim_df.columns)
    )
