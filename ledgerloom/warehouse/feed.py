"""Convert sales feed records into fact rows with surrogate keys, and map those keys back to names."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.screening import with_reasons
from ledgerloom.warehouse.schema import (
    DIMENSION_KEYS,
    MEASURES,
    NATURAL_KEYS,
    Tables,
    value_violations,
)

NAME_COLUMNS = ("product_name", "product_category", "segment_name", "country_name")


def deduplicate_sales(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered sales by `feed_id`, keeping the earliest by `sent_at`."""
    return keep_first(feed, ["feed_id"], ["sent_at"])


def apply_defaults(feed: DataFrame, load_time: datetime) -> DataFrame:
    """Fill omitted columns with their declared defaults and count them in `defaults_applied`.

    A column is omitted if it is missing from the feed, or if it is null and listed in the row's `omitted` array.
    Explicit nulls are preserved.
    """
    defaults = {
        "discounts": F.lit(0),
        "record_created": timestamp_ntz_literal(load_time),
    }

    def is_omitted(name: str) -> Column:
        if name not in feed.columns or "omitted" not in feed.columns:
            return F.lit(name not in feed.columns)
        return F.isnull(name) & F.coalesce(
            F.array_contains("omitted", name), F.lit(False)
        )

    def value_or_default(name: str) -> Column:
        return F.when(is_omitted(name), defaults[name]).otherwise(
            F.col(name) if name in feed.columns else None
        )

    applied_count = sum(is_omitted(name).cast("int") for name in defaults)
    return feed.withColumns(
        {name: value_or_default(name) for name in defaults}
        | {"defaults_applied": applied_count}
    )


def with_discount_band(feed: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the band whose inclusive range contains `discount_pct`, and the count of `matching_bands`.

    If several bands match, the one with the lowest key is used. Bands are bucketed by whole percent,
    turning the range join into an equi-join with no fan-out. The bounds' type allows at most 200,000 buckets.
    """
    percent_buckets = F.sequence(
        F.floor("min_discount").cast("int"), F.floor("max_discount").cast("int")
    )
    bands_by_percent = (
        bands.filter(F.col("min_discount") <= F.col("max_discount"))
        .withColumn("_percent", F.explode(percent_buckets))
        .groupBy("_percent")
        .agg(
            F.collect_list(
                F.struct(
                    "discount_band_key", "band_name", "min_discount", "max_discount"
                )
            ).alias("_bands")
        )
    )
    matches = F.filter(
        "_bands",
        lambda band: F.col("discount_pct").between(
            band["min_discount"], band["max_discount"]
        ),
    )
    return (
        lookup_join(
            feed.withColumn("_percent", F.floor("discount_pct").cast("int")),
            bands_by_percent,
            ["_percent"],
        )
        .withColumn("_bands", matches)
        .select(
            *feed.columns,
            F.array_min("_bands")["discount_band_key"].alias("discount_band_key"),
            F.array_min("_bands")["band_name"].alias("band_name"),
            F.zeroifnull(F.array_size("_bands")).alias("matching_bands"),
        )
    )


def validate_feed(sales: DataFrame, bands: DataFrame, load_time: datetime) -> DataFrame:
    """Apply defaults, assign discount bands and add reject reasons to invalid sales."""
    required = ("sale_date", "product_name", "segment_name", "country_name", *MEASURES)
    violations = value_violations(required, (*NAME_COLUMNS, *MEASURES)) | {
        "no_band:discount_pct": F.col("matching_bands") == 0
    }
    return with_reasons(
        with_discount_band(apply_defaults(sales, load_time), bands), violations
    )


def with_dimension_keys(sales: DataFrame, dimensions: Tables) -> DataFrame:
    """Look up the date, product, segment and country keys (null if unmatched) and add a `resolved` flag.

    Duplicate natural keys resolve to the lowest surrogate key, so the joins never fan out.
    """
    sales = sales.withColumn("date", F.col("sale_date"))
    resolved = F.lit(True)
    for name, natural_key in NATURAL_KEYS.items():
        key = DIMENSION_KEYS[name]
        key_lookup = (
            dimensions[name]
            .dropna(subset=natural_key[0])
            .groupBy(*natural_key)
            .agg(F.min(key).alias(key))
        )
        sales = lookup_join(sales, key_lookup, natural_key, null_safe=True)
        resolved &= F.isnotnull(key)
    return sales.withColumn("resolved", resolved).drop("date")


def with_dimension_names(sales: DataFrame, dimensions: Tables) -> DataFrame:
    """Denormalize loaded fact rows by replacing their five dimension keys with names and the sale date."""
    for name, columns in {**NATURAL_KEYS, "dim_discount_band": ("band_name",)}.items():
        key = DIMENSION_KEYS[name]
        sales = lookup_join(
            sales, dimensions[name].select(key, *columns), [key], "inner"
        )
    return sales.select(
        "feed_id",
        "sales_key",
        F.col("date").alias("sale_date"),
        *NAME_COLUMNS,
        "band_name",
        *MEASURES,
    )
