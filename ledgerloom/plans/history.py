"""Deduplicated transaction history covering the closed years and the open ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import total
from ledgerloom.ledger.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    deduplicate_transactions,
)
from ledgerloom.ledger.schema import TYPED_SCHEMA
from ledgerloom.operators.screening import REJECT_REASONS_COLUMN
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import scratch_scope
from ledgerloom.sources.stored import StoredTable

_SCHEMA = f"{TYPED_SCHEMA}, is_posted boolean, month_year string"


class LedgerHistory:
    """Append-only ledger history under `location`, partitioned by month. Merges never rewrite existing files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = StoredTable(
            spark, f"{location}/transactions", _SCHEMA, partition_by=["month_year"]
        )
        self.quarantine = StoredTable(
            spark,
            f"{location}/quarantine",
            f"line_no bigint, record string, {REJECT_REASONS_COLUMN} string",
        )

    def seed(self, posted_df: DataFrame) -> None:
        """Initialize the history from the closed ledger, unless it already exists."""
        self.table.seed(
            _with_history_columns(deduplicate_transactions(posted_df), is_posted=True)
        )

    @scratch_scope()
    def merge(self, raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> None:
        """Clean a raw ledger, insert new transactions and quarantine rejects. Existing rows are never updated."""
        result = clean(raw_df, rules)
        rejected_df = result.rejected.select(
            "line_no", F.to_json(F.struct("*")).alias("record"), REJECT_REASONS_COLUMN
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add_new(
                _with_history_columns(result.cleaned, is_posted=False),
                ["transaction_id"],
            ),
            lambda: self.quarantine.add_new(rejected_df, ["record"]),
        )

    def monthly_totals(self) -> DataFrame:
        """Return monthly control totals: closed-ledger and inserted row counts, revenue and spend."""
        return (
            self.table.read()
            .groupBy("month_year")
            .agg(
                F.count_if("is_posted").alias("kept_rows"),
                F.count_if(~F.col("is_posted")).alias("inserted_rows"),
                total("revenue").alias("revenue"),
                total("actual_amount").alias("actual_amount"),
            )
        )


def _with_history_columns(ledger_df: DataFrame, is_posted: bool) -> DataFrame:
    return ledger_df.withColumns(
        {"is_posted": F.lit(is_posted), "month_year": month_label("date")}
    )
