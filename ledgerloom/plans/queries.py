"""Batch jobs exposed as queries over a directory of input tables. Outputs are written to the shared directory.

The ledger jobs take CSV input, so ledger tables are first exported to CSV in full, without transformation.
"""

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.sizing import ensure_parallelism
from ledgerloom.plans import (
    cleaning,
    dashboard,
    end_to_end,
    layout,
    loading,
    merging,
    period_report,
    publishing,
    uploads,
)
from ledgerloom.plans.history import LedgerHistory
from ledgerloom.plans.kpi_refresh import FileIncrementalKpis
from ledgerloom.sources.csv_files import export_ledger_csv
from ledgerloom.sources.scratch import new_folder, scratch_scope
from ledgerloom.sources.tables import read_table, read_tables, table_path
from ledgerloom.warehouse.kpis import VIEW_DIMENSIONS
from ledgerloom.warehouse.queries import LOAD_TIME
from ledgerloom.warehouse.schema import FACT, TABLES
from ledgerloom.warehouse.store import WarehouseStore


def _copy_warehouse(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Seed a new warehouse from the input tables without modifying them, and return its location."""
    location = new_folder(spark, "warehouse")
    WarehouseStore(spark, location).seed(read_tables(spark, data_dir, names))
    return location


def _publish(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    return publishing.publish(
        spark,
        read_tables(spark, data_dir, TABLES),
        f"sales_{uuid4().hex[:12]}",
        location,
    )


@scratch_scope()
def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw ledger and read back the cleaned output."""
    return cleaning.run_cleaning(
        spark,
        export_ledger_csv(spark, data_dir, "raw_transactions"),
        new_folder(spark, "cleaning"),
    )


def export_display_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posted ledger with amounts formatted for display and read back the output."""
    posted_df = ensure_parallelism(
        read_table(spark, data_dir, "posted_transactions"), "line_no"
    )
    return cleaning.export_display(posted_df, new_folder(spark, "display"))


@scratch_scope()
def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job on the posted ledger with no missing-value tokens, and return the published KPIs."""
    ledger_path = export_ledger_csv(spark, data_dir, "posted_transactions")
    return dashboard.run_dashboard_export(
        spark, ledger_path, new_folder(spark, "dashboard"), missing_tokens=()
    )


@scratch_scope()
def raw_ledger_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and dashboard jobs on the raw ledger and return the published KPIs."""
    raw_path = export_ledger_csv(spark, data_dir, "raw_transactions")
    return end_to_end.run_ledger_to_dashboard(
        spark, raw_path, new_folder(spark, "ledger-to-dashboard")
    )


def ingest_raw_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw uploads with varying headers into one table of string columns, in file order."""
    return uploads.ingest_raw_uploads(
        read_table(spark, data_dir, "ledger_files"), new_folder(spark, "raw-uploads")
    )


def ingest_cleaned_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaned uploads into one typed table, parsing manually edited amounts leniently."""
    files_df = read_table(spark, data_dir, "ledger_files")
    return uploads.ingest_cleaned_uploads(
        files_df, new_folder(spark, "cleaned-uploads")
    )


def clean_uploaded_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw uploads as one ledger, deduplicating transactions across uploads."""
    return uploads.clean_raw_uploads(
        read_table(spark, data_dir, "ledger_files"),
        new_folder(spark, "cleaned-branches"),
    )


def merge_ledger_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned open ledger into the posted transaction history and return monthly totals."""
    history = LedgerHistory(spark, new_folder(spark, "history"))
    history.seed(read_table(spark, data_dir, "posted_transactions"))
    history.merge(read_table(spark, data_dir, "raw_transactions"))
    return history.monthly_totals()


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid warehouse rows and the KPI view as a new database, and return control totals."""
    return _publish(spark, data_dir, new_folder(spark, "database"))


def report_published_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 10, 1),
    last_day: date = date(2020, 12, 31),
) -> DataFrame:
    """Publish the warehouse and report daily sales for the period with a year-over-year comparison."""
    location = new_folder(spark, "database")
    _publish(spark, data_dir, location)
    return period_report.daily_sales(spark, location, first_day, last_day)


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse with deduplicated products, segments and countries, and return the surviving members."""
    return merging.run_member_merge(
        spark, data_dir, new_folder(spark, "merged-members")
    )


def load_sales_feed(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the sales feed into a copy of the warehouse and return the loaded sales."""
    location = _copy_warehouse(spark, data_dir, TABLES)
    return loading.run_sales_load(
        spark, table_path(data_dir, "sales_feed"), location, load_time
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product changes into a copy of the product dimension and return the result."""
    location = _copy_warehouse(spark, data_dir, ["dim_product"])
    return loading.run_product_upsert(
        spark, table_path(data_dir, "product_changes"), location
    )


def layout_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales fact layouts optimized for date/product and segment/country queries, and return control totals."""
    output_dir = new_folder(spark, "layouts")
    layout.write_layouts(read_table(spark, data_dir, FACT), output_dir)
    return layout.control_totals(spark, output_dir)


def refresh_sales_kpis(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2020, 10, 1)
) -> DataFrame:
    """Materialize the KPI view as of the cutoff, incrementally merge fact rows loaded since, and return the view."""
    dimensions = read_tables(spark, data_dir, VIEW_DIMENSIONS)
    kpi_view = FileIncrementalKpis(
        spark, new_folder(spark, "sales-kpis"), table_path(data_dir, FACT)
    )
    kpi_view.build(dimensions, cutoff)
    kpi_view.refresh(dimensions)
    return kpi_view.read()
