"""Ledger report queries over a directory of input tables. Persisted results are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ledger import date_formats, quality
from ledgerloom.ledger.cleaning import split_valid_and_rejected
from ledgerloom.ledger.drift import compute_population_drift
from ledgerloom.ledger.fills import build_fill_value_table
from ledgerloom.ledger.spellings import cluster_spellings
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.scratch import persist_as_table, scratch_scope
from ledgerloom.sources.tables import read_table


def _read_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def validate_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw value that would be rejected or lost, so that it can be corrected at the source."""
    return persist_as_table(
        quality.find_invalid_values(_read_raw_ledger(spark, data_dir)), "faulty-values"
    )


def profile_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw ledger before cleaning."""
    return quality.profile_columns(_read_raw_ledger(spark, data_dir))


@scratch_scope()
def ledger_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and persist the nine fill values that cleaning uses for imputation."""
    valid_df, _ = split_valid_and_rejected(
        _read_raw_ledger(spark, data_dir).drop("notes")
    )
    return persist_as_table(build_fill_value_table(valid_df), "fill-values")


@scratch_scope()
def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the audit trail of every imputation, standardization and sign change made by cleaning."""
    return persist_as_table(
        quality.build_change_log(_read_raw_ledger(spark, data_dir)), "change-log"
    )


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction ids, and whether keeping the first row discards conflicting values."""
    return quality.find_duplicate_transactions(_read_raw_ledger(spark, data_dir))


def reconcile_cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each amount column's raw total with its cleaned total."""
    return quality.reconcile_totals(_read_raw_ledger(spark, data_dir))


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the open ledger's drift from the posted ledger, which supplies the streaming job's fill values."""
    valid_df, _ = split_valid_and_rejected(
        _read_raw_ledger(spark, data_dir).drop("notes")
    )
    return compute_population_drift(
        read_table(spark, data_dir, "posted_transactions"), valid_df
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five median fill values in a single pass."""
    return quality.estimate_medians(_read_raw_ledger(spark, data_dir))


@scratch_scope()
def cluster_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a proposed canonical spelling for every region, to catch typos not covered by the fixed rules."""
    return persist_as_table(
        cluster_spellings(_read_raw_ledger(spark, data_dir), "region"),
        "region-spellings",
    )
