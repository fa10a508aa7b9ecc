"""Standalone queries for each step of the KPI view and the initial warehouse load. Results are not persisted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import number_rows
from ledgerloom.operators.screening import accepted
from ledgerloom.sources.scratch import literal_table, stage
from ledgerloom.sources.tables import SCHEMAS, read_table, read_tables
from ledgerloom.warehouse import feed
from ledgerloom.warehouse.dimensions import new_members
from ledgerloom.warehouse.kpis import (
    VIEW_TOTALS,
    VIEW_GRAIN,
    VIEW_TABLES,
    join_star,
    kpi_view,
)
from ledgerloom.warehouse.queries import LOAD_TIME
from ledgerloom.warehouse.schema import DIMENSION_KEYS, FACT, MEASURES, NATURAL_KEYS


def _select_kpis(spark: SparkSession, data_dir: str, *figures: str) -> DataFrame:
    return kpi_view(read_tables(spark, data_dir, VIEW_TABLES)).select(
        *VIEW_GRAIN, *figures
    )


def _initial_dimension_load(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    empty_dimension = literal_table(spark, [], SCHEMAS[dimension])
    return new_members(
        dimension, empty_dimension, read_table(spark, data_dir, "sales_feed"), LOAD_TIME
    )


def join_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level sales behind the KPI view, with its dimension attributes, for drill-through."""
    sales = join_star(read_tables(spark, data_dir, VIEW_TABLES), ("date", *VIEW_GRAIN))
    return sales.select("sales_key", "date", *VIEW_GRAIN, *MEASURES)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net sales, profit, cost of goods sold and discounts at the KPI view's grain."""
    return _select_kpis(spark, data_dir, *VIEW_TOTALS)


def sales_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of profit to net sales at the KPI view's grain."""
    return _select_kpis(spark, data_dir, "profit_margin")


def sales_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of discounts to gross sales at the KPI view's grain."""
    return _select_kpis(spark, data_dir, "discount_percentage")


def sales_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of cost of goods sold to net sales at the KPI view's grain."""
    return _select_kpis(spark, data_dir, "loss_ratio")


def sales_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial date dimension from the feed, with no gaps between dates."""
    return _initial_dimension_load(spark, data_dir, "dim_date")


def sales_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial product dimension from the feed, with surrogate keys."""
    return _initial_dimension_load(spark, data_dir, "dim_product")


def sales_dim_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial segment dimension from the feed, with surrogate keys."""
    return _initial_dimension_load(spark, data_dir, "dim_segment")


def sales_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial country dimension from the feed, with surrogate keys."""
    return _initial_dimension_load(spark, data_dir, "dim_country")


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the feed's valid sales, assigning sales keys and resolving existing and new members."""
    dimensions = read_tables(spark, data_dir, DIMENSION_KEYS)
    fact = read_table(spark, data_dir, FACT)
    sales = feed.deduplicate_sales(read_table(spark, data_dir, "sales_feed"))
    valid = accepted(
        feed.validate_feed(sales, dimensions["dim_discount_band"], LOAD_TIME)
    )
    valid = number_rows(
        valid,
        ["feed_id"],
        "sales_key",
        start=(fact.agg(F.max("sales_key")).first()[0] or 0) + 1,
    )
    for name in NATURAL_KEYS:
        dimensions[name] = dimensions[name].union(
            stage(new_members(name, dimensions[name], valid, LOAD_TIME), name)
        )
    fact_cols = (F.col(name).cast(dtype) for name, dtype in fact.dtypes)
    return feed.with_dimension_keys(valid, dimensions).select(*fact_cols)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to incoming sales in `feed_id` order, starting after the fact table's maximum key."""
    max_key = read_table(spark, data_dir, FACT).agg(F.max("sales_key")).first()[0]
    sales = read_table(spark, data_dir, "sales_feed").select("feed_id").distinct()
    return number_rows(sales, ["feed_id"], "sales_key", start=(max_key or 0) + 1)
