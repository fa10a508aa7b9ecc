"""Queries that run each ledger source and sink in isolation, to verify one I/O step without running a full job."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.dashboard.kpis import compute_financial_kpis
from ledgerloom.dashboard.star import build_star
from ledgerloom.ledger.cleaning import clean
from ledgerloom.ledger.repairs import clear_missing_tokens
from ledgerloom.plans import cleaning, dashboard
from ledgerloom.sources.csv_files import (
    FAULTY_RECORD,
    RECORD_FAULT,
    export_ledger_csv,
    write_csv,
)
from ledgerloom.sources.scratch import new_folder, scratch_scope
from ledgerloom.sources.tables import read_table


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger CSV as the cleaning job does: string columns, with missing-value tokens as nulls."""
    raw_df = cleaning.read_raw_ledger(
        spark, export_ledger_csv(spark, data_dir, "raw_transactions")
    )
    return clear_missing_tokens(raw_df.drop(RECORD_FAULT, FAULTY_RECORD))


def scan_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posted ledger CSV as the dashboard job does: typed columns, with amounts as doubles."""
    path = export_ledger_csv(spark, data_dir, "posted_transactions")
    return dashboard.read_cleaned_ledger(spark, path, missing_tokens=())


@scratch_scope()
def sink_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw ledger table, write only the cleaned CSV and read it back."""
    return write_csv(
        clean(read_table(spark, data_dir, "raw_transactions")).cleaned,
        new_folder(spark, "cleaned"),
    )


@scratch_scope()
def sink_display_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw ledger table, write only the display-formatted CSV and read it back."""
    cleaned_df = clean(read_table(spark, data_dir, "raw_transactions")).cleaned
    return cleaning.export_display(cleaned_df, new_folder(spark, "display"))


def sink_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posted ledger's star schema as four CSV outputs and return the output row counts."""
    star_schema = build_star(read_table(spark, data_dir, "posted_transactions"))
    return dashboard.write_star(star_schema, new_folder(spark, "star")).row_counts()


def sink_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posted ledger's KPIs as JSON and read them back."""
    output_dir = new_folder(spark, "metrics")
    dashboard.write_metrics(
        compute_financial_kpis(read_table(spark, data_dir, "posted_transactions")),
        output_dir,
    )
    return dashboard.read_metrics(spark, output_dir)
