"""Two copies of the sales fact table, each optimized for one access pattern, in place of database indexes.

Partition pruning skips months or segments. Within a partition, rows are sorted across files, so
Parquet statistics also enable data skipping by day, product or country.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import money_sum
from ledgerloom.operators.joins import union_all
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.warehouse.schema import FACT, month_key

# Layout name -> (partition column, sort keys).
LAYOUTS = {
    "date_product": ("month_key", ("date_key", "product_key")),
    "segment_country": ("segment_key", ("segment_key", "country_key")),
}


def write_layout(fact: DataFrame, layout: str, folder: str) -> None:
    """Write the full fact table in one of the `LAYOUTS`, overwriting any existing copy."""
    partition_col, sort_keys = LAYOUTS[layout]
    df = (
        fact
        if partition_col in fact.columns
        else fact.withColumn(partition_col, month_key())
    )
    # Salt with the input partition ID so that a skewed key pair spreads across multiple range partitions.
    partitioned_df = (
        df.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_input")
        .drop("_input")
    )
    write_parquet(
        partitioned_df.sortWithinPartitions(partition_col, *sort_keys),
        folder,
        [partition_col],
    )


def write_layouts(fact: DataFrame, output_dir: str) -> None:
    """Write the fact table in both layouts, each to `output_dir/<layout>`."""
    write_tasks = (
        partial(write_layout, fact, layout, f"{output_dir}/{layout}")
        for layout in LAYOUTS
    )
    run_concurrently(fact.sparkSession, *write_tasks)


def read_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Read a fact table written by `write_layout`. `month_key` is populated if it is the partition column."""
    return spark.read.schema(f"{SCHEMAS[FACT]}, month_key bigint").parquet(folder)


def in_date_range(start_date_key: int, end_date_key: int) -> Column:
    """Return an inclusive date range predicate that also filters on `month_key` for partition pruning."""
    partition_filter = F.col("month_key").between(
        month_key(F.lit(start_date_key)), month_key(F.lit(end_date_key))
    )
    return partition_filter & F.col("date_key").between(start_date_key, end_date_key)


def _read_named_layout(spark: SparkSession, output_dir: str, layout: str) -> DataFrame:
    return read_layout(spark, f"{output_dir}/{layout}")


def sales_by_date(
    spark: SparkSession,
    output_dir: str,
    start_date_key: int,
    end_date_key: int,
    product_key: int | None = None,
) -> DataFrame:
    """Return sales in a date range, optionally for one product, scanning only the matching month partitions."""
    sales_df = _read_named_layout(spark, output_dir, "date_product").filter(
        in_date_range(start_date_key, end_date_key)
    )
    return (
        sales_df
        if product_key is None
        else sales_df.filter(F.col("product_key") == product_key)
    ).drop("month_key")


def sales_by_market(
    spark: SparkSession,
    output_dir: str,
    segment_key: int,
    country_key: int | None = None,
) -> DataFrame:
    """Return sales for a segment, optionally in one country, scanning only that segment's partition."""
    sales_df = _read_named_layout(spark, output_dir, "segment_country").filter(
        F.col("segment_key") == segment_key
    )
    return (
        sales_df
        if country_key is None
        else sales_df.filter(F.col("country_key") == country_key)
    ).drop("month_key")


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return row counts and net sales from the stored data, per layout and sort key pair."""
    return union_all(
        _read_named_layout(spark, output_dir, layout)
        .groupBy(
            F.lit(layout).alias("layout"),
            F.col(first_key).alias("first_key"),
            F.col(second_key).alias("second_key"),
        )
        .agg(F.count("*").alias("row_count"), money_sum("net_sales").alias("net_sales"))
        for layout, (_, (first_key, second_key)) in LAYOUTS.items()
    )
