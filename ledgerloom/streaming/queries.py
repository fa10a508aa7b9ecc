"""Query wrappers for the streaming jobs: each processes all available input and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger.fills import compute_fill_values
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_table, read_tables, stream_table
from ledgerloom.streaming.dashboard import (
    CustomerStatusStream,
    MeasuresStream,
    OverspendAlertStream,
)
from ledgerloom.streaming.ledger import CleaningStream, UploadIntakeStream
from ledgerloom.streaming.sales import (
    FeedHealthStream,
    ProductChangeStream,
    SalesKpiStream,
    SalesLoadStream,
)
from ledgerloom.warehouse.kpis import VIEW_DIMENSIONS
from ledgerloom.warehouse.schema import TABLES


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw transactions as they arrive, imputing with fill values precomputed from the posted ledger."""
    fills = compute_fill_values(read_table(spark, data_dir, "posted_transactions"))
    job = CleaningStream(spark, new_folder(spark, "cleaning-stream"), fills)
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_ledger_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest branch uploads as they arrive, and return each file's status and record counts."""
    job = UploadIntakeStream(spark, new_folder(spark, "upload-intake"))
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard measures per month and region as transactions are posted."""
    job = MeasuresStream(spark, new_folder(spark, "measures"))
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per customer with their latest attributes, totals and churn status."""
    job = CustomerStatusStream(spark, new_folder(spark, "customer-status"))
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_overspend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a customer's cumulative spend for a year first exceeds their budget by more than 25%."""
    job = OverspendAlertStream(spark, new_folder(spark, "overspend-alerts"))
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales KPIs per segment and country without double counting replayed loads."""
    job = SalesKpiStream(
        spark,
        new_folder(spark, "sales-kpis"),
        read_tables(spark, data_dir, VIEW_DIMENSIONS),
    )
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_load_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed into a copy of the warehouse, and return the loaded sales."""
    job = SalesLoadStream(spark, new_folder(spark, "warehouse"))
    job.store.seed(read_tables(spark, data_dir, TABLES))
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product changes into a copy of `dim_product` as they arrive, and return the updated dimension."""
    job = ProductChangeStream(spark, new_folder(spark, "products"))
    job.store.seed(read_tables(spark, data_dir, ["dim_product"]))
    return job.catch_up(stream_table(spark, data_dir, job.source))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics on redelivered, late and incomplete rows in the sales feed."""
    job = FeedHealthStream(spark, new_folder(spark, "feed-health"))
    return job.catch_up(stream_table(spark, data_dir, job.source))
