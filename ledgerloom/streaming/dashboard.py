"""Streaming jobs over posted transactions: monthly measures, customer status and overspend alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.dashboard.measures import additive_amounts
from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import MONEY_TYPE, money_sum_or_zero, total
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.session import run_concurrently
from ledgerloom.streaming.job import StreamJob


class MeasuresStream(StreamJob):
    """Maintains revenue, profit and the three dashboard measures per month and region.

    Distinct counts are computed incrementally: a customer is counted on their first row in a group,
    and counted as churned on their first churn row in that group.
    """

    source = "posted_transactions"
    GROUP = ("month_year", "region")
    COUNTS = ("transactions", "customers", "churned_customers")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        key_schema = "month_year string, region string"
        self.sightings = self.table(
            "sightings",
            f"{key_schema}, customer_id string, churning boolean",
            partition_by=["month_year"],
        )
        measure_fields = [
            *(f"{name} bigint" for name in self.COUNTS),
            *(f"{name} {MONEY_TYPE}" for name in additive_amounts()),
        ]
        self.totals = self.table(
            "measures", ", ".join([key_schema, *measure_fields]), keys=self.GROUP
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("month_year", month_label("date"))
        customers_df = batch_df.select(
            *self.GROUP, "customer_id", terms.sightings().alias("churning")
        ).distinct()
        first_seen_df = self.sightings.add_new(
            customers_df, customers_df.columns, batch_id
        ).withColumns(
            {
                "customers": (~F.col("churning")).cast("int"),
                "churned_customers": F.col("churning").cast("int"),
            }
        )
        amounts = additive_amounts()
        increments_df = (
            union_all(
                [
                    batch_df.withColumns({"transactions": F.lit(1), **amounts}),
                    first_seen_df,
                ]
            )
            .groupBy(*self.GROUP)
            .agg(*(total(name).alias(name) for name in (*self.COUNTS, *amounts)))
        )
        self.totals.accumulate(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *self.GROUP,
            "transactions",
            "revenue",
            "profit",
            terms.loss_ratio().alias("loss_ratio"),
            terms.budget_variance_pct().alias("budget_variance_pct"),
            "customers",
            terms.retention_rate().alias("retention_rate"),
        )


class CustomerStatusStream(StreamJob):
    """Maintains one row per customer with their totals and their latest attributes and churn status.

    This uses a native streaming aggregation: Spark partially aggregates hot customer keys before
    the shuffle, and emits only the customers updated in each micro-batch.
    """

    source = "posted_transactions"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.customers = self.table(
            "customers",
            f"""customer_id string, segment string, region string, country string, churned boolean,
            first_date date, last_date date, transactions bigint, orders bigint, revenue {MONEY_TYPE}""",
            keys=["customer_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        status = F.struct(*terms.CUSTOMER_ATTRIBUTES, terms.is_churn().alias("churned"))
        return stream.groupBy("customer_id").agg(
            F.max_by(status, F.struct("date", "line_no")).alias("status"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("transactions"),
            total("orders_count").alias("orders"),
            money_sum_or_zero("revenue").alias("revenue"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rewrite replayed batches rather than skipping them: Spark only commits state for a batch that is
        # consumed, and the upsert is idempotent.
        self.customers.add(batch_df.select("*", "status.*"))

    def result(self) -> DataFrame:
        return self.customers.read()


class OverspendAlertStream(StreamJob):
    """Emits one alert per named customer and year, when cumulative spend first exceeds `limit` times the budget.

    Batches must arrive in `line_no` order, and the first `min_rows - 1` rows never trigger an alert.
    """

    source = "posted_transactions"
    ACCOUNT = ("customer_id", "year")
    RUNNING = ("rows_seen", "running_budget", "running_actual")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        limit: Decimal = Decimal("1.25"),
        min_rows: int = 3,
    ):
        super().__init__(spark, output_dir)
        self.limit, self.min_rows = limit, min_rows
        key_schema = "customer_id string, year int"
        totals_schema = f"rows_seen bigint, running_budget {MONEY_TYPE}, running_actual {MONEY_TYPE}"
        self.balances = self.table(
            "balances",
            f"{key_schema}, {totals_schema}",
            keys=self.ACCOUNT,
            partition_by=["year"],
        )
        self.alerts = self.table(
            "alerts",
            f"{key_schema}, line_no bigint, date date, {totals_schema}",
            partition_by=["year"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = (
            batch_df.filter(terms.is_named_customer())
            .dropna(subset=["budget_amount", "actual_amount"])
            .select(
                "customer_id",
                F.year("date"),
                "line_no",
                "date",
                F.lit(1),
                "budget_amount",
                "actual_amount",
            )
            .toDF(*self.alerts.schema.names)
        )
        increments_df = entries_df.groupBy(*self.ACCOUNT).agg(
            *(F.sum(name).alias(name) for name in self.RUNNING)
        )
        # An opening balance has a null `line_no`, so it sorts before the account's entries.
        opening_df = self.balances.matching(
            increments_df, self.ACCOUNT, before=batch_id
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.add_new(
                self._first_breaches(union_all([entries_df, opening_df])),
                self.ACCOUNT,
                batch_id,
            ),
            lambda: self.balances.accumulate(increments_df, batch_id),
        )

    def _first_breaches(self, entries_df: DataFrame) -> DataFrame:
        preceding_sums = {f"{name}_before": F.col(name) for name in self.RUNNING}
        cumulative_df = aggregate_preceding(
            entries_df, self.ACCOUNT, ["line_no"], sums=preceding_sums
        ).withColumns(
            {name: F.col(f"{name}_before") + F.col(name) for name in self.RUNNING}
        )
        # At precision 38, Spark would round the threshold to two decimal places for the comparison.
        budget, actual = (
            F.col(name).cast("decimal(28,2)")
            for name in ("running_budget", "running_actual")
        )
        breaches_df = cumulative_df.dropna(subset="line_no").filter(
            (F.col("rows_seen") >= self.min_rows)
            & (budget > 0)
            & (actual > budget * self.limit)
        )
        return keep_first(breaches_df, self.ACCOUNT, ["line_no"])

    def result(self) -> DataFrame:
        return self.alerts.read()
