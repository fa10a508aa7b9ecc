"""Batch jobs that load input files into the warehouse store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import require_input
from ledgerloom.sources.tables import read_parquet_batch
from ledgerloom.warehouse.store import WarehouseStore


def open_warehouse(spark: SparkSession, location: str) -> WarehouseStore:
    """Open a seeded warehouse. `location` must exist, so a mistyped path cannot create an empty one."""
    require_input(spark, location)
    return WarehouseStore(spark, location)


def run_sales_load(
    spark: SparkSession, feed_path: str, location: str, load_time: datetime
) -> DataFrame:
    """Load a feed into the warehouse at `location`, and return all sales loaded from feeds so far."""
    store = open_warehouse(spark, location)
    store.load_sales(read_parquet_batch(spark, feed_path, "sales_feed"), load_time)
    return store.loaded_sales()


def run_product_upsert(
    spark: SparkSession, changes_path: str, location: str
) -> DataFrame:
    """Upsert product changes into the warehouse at `location`, and return the updated product dimension."""
    store = open_warehouse(spark, location)
    store.edit_products(read_parquet_batch(spark, changes_path, "product_changes"))
    return store.table("dim_product")
