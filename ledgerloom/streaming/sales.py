"""Streaming jobs for the sales warehouse: KPIs, sales loads, product upserts and feed monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.streaming.job import StreamJob
from ledgerloom.warehouse.kpis import TOTALS, kpi_columns, sales_totals
from ledgerloom.warehouse.schema import FACT, Tables, month_key
from ledgerloom.warehouse.store import WarehouseStore


class SalesKpiStream(StreamJob):
    """Maintains monthly KPIs per segment and country from fact rows, deduplicating replayed rows.

    Previously counted rows are partitioned by sale month, so each batch only reads the matching partitions.
    """

    source = FACT
    GROUP = ("year", "month_name", "segment_name", "country_name")

    def __init__(self, spark: SparkSession, output_dir: str, dimensions: Tables):
        super().__init__(spark, output_dir)
        self.dimensions = dimensions
        self.counted = self.table(
            "counted", f"{SCHEMAS[FACT]}, month_key bigint", partition_by=["month_key"]
        )
        base_schema = "year int, month_name string, segment_name string, country_name string, row_count bigint"
        self.totals = self.table(
            "kpis",
            ", ".join([base_schema, *(f"{name} {MONEY_TYPE}" for name in TOTALS)]),
            keys=self.GROUP,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.distinct().withColumn("month_key", month_key())
        new_rows_df = self.counted.add_new(deduped_df, deduped_df.columns, batch_id)
        increments_df = sales_totals(
            {**self.dimensions, FACT: new_rows_df}, self.GROUP, {"row_count": F.lit(1)}
        )
        self.totals.accumulate(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().select(*self.GROUP, "row_count", *kpi_columns())


class SalesLoadStream(StreamJob):
    """Loads each sale in the feed exactly once into the warehouse at `output_dir`.

    Each batch uses the current time as its load timestamp unless `load_time` is given.
    """

    source = "sales_feed"

    def __init__(
        self, spark: SparkSession, output_dir: str, load_time: datetime | None = None
    ):
        super().__init__(spark, output_dir)
        self.store = WarehouseStore(spark, output_dir)
        self.load_time = load_time

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load_sales(batch_df, self.load_time or datetime.now())

    def result(self) -> DataFrame:
        return self.store.loaded_sales()


class ProductChangeStream(StreamJob):
    """Upserts product changes into the warehouse at `output_dir`, ignoring duplicate and stale changes.

    Batches must arrive in `change_id` order.
    """

    source = "product_changes"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.store = WarehouseStore(spark, output_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.edit_products(batch_df, skip_outdated=True)

    def result(self) -> DataFrame:
        return self.store.table("dim_product")


class FeedHealthStream(StreamJob):
    """Counts the feed's total, distinct, late and incomplete rows per hourly `sent_at` window."""

    source = "sales_feed"
    ESSENTIAL = (
        "sale_date",
        "product_name",
        "segment_name",
        "country_name",
        "net_sales",
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, allowed_delay_days: int = 1
    ):
        super().__init__(spark, output_dir)
        self.allowed_delay_days = allowed_delay_days
        self.seen = self.table(
            "seen",
            "feed_id bigint, window_start timestamp_ntz, delay_days int, is_incomplete boolean, month_year string",
            partition_by=["month_year"],
        )
        self.hours = self.table(
            "hours",
            """window_start timestamp_ntz, deliveries bigint, distinct_rows bigint, late_rows bigint,
            max_delay_days int, incomplete_rows bigint""",
            keys=["window_start"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sent_date = F.col("sent_at").cast("date")
        deliveries_df = batch_df.select(
            "feed_id",
            F.window("sent_at", "1 hour")["start"].alias("window_start"),
            F.datediff(sent_date, "sale_date").alias("delay_days"),
            F.greatest(*map(F.isnull, self.ESSENTIAL)).alias("is_incomplete"),
            month_label(sent_date).alias("month_year"),
        )
        new_row_metrics_df = (
            self.seen.add_new(
                deliveries_df.distinct(), ["feed_id", "month_year"], batch_id
            )
            .groupBy("window_start")
            .agg(
                F.count("*").alias("distinct_rows"),
                F.count_if(F.col("delay_days") > self.allowed_delay_days).alias(
                    "late_rows"
                ),
                F.max("delay_days").alias("max_delay_days"),
                F.count_if("is_incomplete").alias("incomplete_rows"),
            )
        )
        increments_df = (
            deliveries_df.groupBy("window_start")
            .agg(F.count("*").alias("deliveries"))
            .join(new_row_metrics_df, "window_start", "left")
            .fillna(0, ["distinct_rows", "late_rows", "incomplete_rows"])
        )
        self.hours.accumulate(increments_df, batch_id, maxima=["max_delay_days"])

    def result(self) -> DataFrame:
        return self.hours.read()
