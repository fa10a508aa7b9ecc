"""Warehouse lookups, audits and reports as queries over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.warehouse import audits, feed, kpis, reports
from ledgerloom.warehouse.kpis import MERGED_VIEW_NAME, VIEW_NAME, VIEW_TABLES
from ledgerloom.warehouse.returns import match_returns
from ledgerloom.warehouse.schema import DIMENSION_KEYS, FACT, NATURAL_KEYS, TABLES
from ledgerloom.warehouse.store import WarehouseStore

# A fixed default load timestamp keeps query results deterministic.
LOAD_TIME = datetime(2021, 7, 1)


def _read_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.deduplicate_sales(read_table(spark, data_dir, "sales_feed"))


def _extend_dimension(
    spark: SparkSession, data_dir: str, dimension: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    store = WarehouseStore(spark, new_folder(spark, "warehouse"))
    store.seed(read_tables(spark, data_dir, [dimension]))
    return store.extend(dimension, read_table(spark, data_dir, "sales_feed"), load_time)


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover the feed without gaps and return the inserted rows."""
    return _extend_dimension(spark, data_dir, "dim_date")


def extend_dim_product(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Insert the feed's new products into the product dimension and return them."""
    return _extend_dimension(spark, data_dir, "dim_product", load_time)


def extend_dim_segment(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Insert the feed's new segments into the segment dimension and return them."""
    return _extend_dimension(spark, data_dir, "dim_segment", load_time)


def extend_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new countries into the country dimension and return them."""
    return _extend_dimension(spark, data_dir, "dim_country")


def assign_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a discount band to each incoming sale, with a match count that exposes gaps and overlaps."""
    banded = feed.with_discount_band(
        _read_distinct_sales(spark, data_dir),
        read_table(spark, data_dir, "dim_discount_band"),
    )
    return banded.select(
        "feed_id", "discount_pct", "discount_band_key", "band_name", "matching_bands"
    )


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up dimension keys for incoming sales, flagging sales with late-arriving dimension members."""
    keyed = feed.with_dimension_keys(
        _read_distinct_sales(spark, data_dir),
        read_tables(spark, data_dir, NATURAL_KEYS),
    )
    return keyed.select(
        "feed_id", "date_key", "product_key", "segment_key", "country_key", "resolved"
    )


def apply_column_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Apply the declared defaults to omitted columns in incoming sales, preserving explicit nulls."""
    defaulted = feed.apply_defaults(_read_distinct_sales(spark, data_dir), load_time)
    return defaulted.select(
        "feed_id", "discounts", "record_created", "defaults_applied"
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the six warehouse tables."""
    return audits.key_violations(read_tables(spark, data_dir, TABLES))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the six warehouse tables."""
    return audits.null_counts(read_tables(spark, data_dir, TABLES))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned fact rows and the sales affected."""
    return audits.find_orphan_keys(read_tables(spark, data_dir, TABLES))


def audit_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension and feed values that exceed their declared length or precision."""
    return audits.oversized_values(
        read_tables(spark, data_dir, [*DIMENSION_KEYS, "sales_feed"])
    )


def audit_sales_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which the stored sales measures are inconsistent with each other."""
    return audits.arithmetic_mismatches(read_table(spark, data_dir, FACT))


def audit_lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members whose names collide when case and accents are ignored."""
    return audits.find_name_collisions(
        read_tables(spark, data_dir, [FACT, *audits.NAMED_DIMENSIONS])
    )


def reconcile_view_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the KPI view to the fact table, attributing each dropped row to an unmatched dimension."""
    return audits.view_reconciliation(read_tables(spark, data_dir, VIEW_TABLES))


def sales_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs by year, month, segment, country and product, and register the `sales_kpis` temp view."""
    view = kpis.kpi_view(read_tables(spark, data_dir, VIEW_TABLES))
    view.createOrReplaceTempView(VIEW_NAME)
    return view


def sales_kpis_by_folded_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI view with case- and accent-insensitive grouping of names."""
    return kpis.kpi_view(
        kpis.canonicalize_names(read_tables(spark, data_dir, VIEW_TABLES))
    )


def sales_kpis_merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs regardless of case and accents, registered for SQL as the view `sales_kpis_merged_names`."""
    view = sales_kpis_by_folded_name(spark, data_dir)
    view.createOrReplaceTempView(MERGED_VIEW_NAME)
    return view


def sales_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales KPIs with subtotals by year, quarter, region and country."""
    return kpis.kpi_rollup(read_tables(spark, data_dir, VIEW_TABLES))


def discount_band_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, margin and loss-making sales across discount bands."""
    return reports.band_profitability(
        read_tables(spark, data_dir, [FACT, "dim_discount_band", "dim_product"])
    )


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable products per country, segment and year, with their prior-year rank."""
    return reports.top_products(read_tables(spark, data_dir, VIEW_TABLES))


def sales_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's year-over-year change in net sales into volume, price, new and lost products."""
    return reports.price_volume_bridge(
        read_tables(spark, data_dir, [FACT, "dim_date", "dim_product"])
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the sale it reverses, keeping unmatched returns."""
    return match_returns(read_table(spark, data_dir, FACT))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sold products without keeping a count for every product."""
    return reports.frequent_products(
        read_tables(spark, data_dir, [FACT, "dim_product"])
    )
