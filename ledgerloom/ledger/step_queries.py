"""Queries that run each cleaning step in isolation on the full raw ledger, to inspect its effect.

No rows are rejected here, so fill values can differ slightly from those of the full pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ledger import fills, repairs
from ledgerloom.ledger.cleaning import deduplicate_transactions
from ledgerloom.ledger.schema import (
    AMOUNT_COLUMNS,
    ANONYMOUS,
    FLAG_COLUMNS,
    LABEL_COLUMNS,
    RAW_COLUMNS,
    REGION_CORRECTIONS,
)
from ledgerloom.operators.medians import exact_medians
from ledgerloom.sources.tables import read_table


def _read_raw_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repairs.clear_missing_tokens(
        read_table(spark, data_dir, "raw_transactions").select("line_no", *columns)
    )


def fix_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct known misspellings in region names."""
    return repairs.fix_misspellings(
        _read_raw_columns(spark, data_dir, "region"), "region", REGION_CORRECTIONS
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer ids with a single anonymous customer id."""
    return repairs.fill_nulls(
        _read_raw_columns(spark, data_dir, "customer_id"), {"customer_id": ANONYMOUS}
    )


def parse_amounts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts, keeping rows where every amount is parseable or missing. Cleaning rejects the other rows."""
    raw_df = _read_raw_columns(spark, data_dir, *AMOUNT_COLUMNS).withColumn(
        "keyed", F.array_size(F.array_compact(F.array(*AMOUNT_COLUMNS)))
    )
    parsed_df = repairs.parse_keyed_amounts(raw_df)
    return parsed_df.filter(
        F.array_size(F.array_compact(F.array(*AMOUNT_COLUMNS))) == F.col("keyed")
    ).drop("keyed")


def parse_amounts_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw amounts as the dashboard would: unparseable values and those prefixed with `NA ` become null."""
    return repairs.parse_edited_amounts(
        _read_raw_columns(spark, data_dir, *AMOUNT_COLUMNS)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and unparseable amounts with their column's exact median."""
    amounts = repairs.parse_keyed_amounts(
        _read_raw_columns(spark, data_dir, *AMOUNT_COLUMNS)
    )
    return repairs.fill_nulls(amounts, exact_medians(amounts, AMOUNT_COLUMNS))


def abs_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the absolute value of all amounts except claims, where a negative value is a recovery."""
    return repairs.abs_amounts(
        repairs.parse_keyed_amounts(_read_raw_columns(spark, data_dir, *AMOUNT_COLUMNS))
    )


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amounts consistently for display, regardless of their input format."""
    return repairs.format_amounts(
        repairs.parse_keyed_amounts(_read_raw_columns(spark, data_dir, *AMOUNT_COLUMNS))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates. Values that are not valid calendar dates become null."""
    return repairs.parse_dates(_read_raw_columns(spark, data_dir, "date"))


def impute_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid dates with the latest date."""
    dates = parse_dates(spark, data_dir)
    return repairs.fill_nulls(dates, fills.get_latest_dates(dates))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case segments, categories and countries."""
    return repairs.normalize_labels(_read_raw_columns(spark, data_dir, *LABEL_COLUMNS))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize labels and impute missing ones with their column's mode."""
    labels = normalize_labels(spark, data_dir)
    return repairs.fill_nulls(labels, fills.compute_modes(labels))


def derive_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw region and country along with their concatenation, `location`."""
    return repairs.derive_location(
        _read_raw_columns(spark, data_dir, "region", "country")
    )


def cast_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the claim and churn flags to integers. Values that would make cleaning reject the row become null."""
    return repairs.cast_flags(_read_raw_columns(spark, data_dir, *FLAG_COLUMNS))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by transaction id, keeping the first occurrence."""
    return deduplicate_transactions(_read_raw_columns(spark, data_dir, *RAW_COLUMNS))
