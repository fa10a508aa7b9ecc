"""Streaming jobs for the ledger: transaction cleaning and upload ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ledger.cleaning import DEFAULT_RULES, CleaningRules, clean
from ledgerloom.ledger.fills import FillValues
from ledgerloom.ledger.schema import RAW_COLUMNS, TYPED_SCHEMA
from ledgerloom.ledger.uploads import absent_columns, open_uploads, read_records
from ledgerloom.operators.joins import join_null_safe, union_all
from ledgerloom.operators.screening import REJECT_REASONS_COLUMN
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.streaming.job import StreamJob


class CleaningStream(StreamJob):
    """Incrementally cleans raw transactions, imputing missing values with precomputed fill values.

    Deduplication keeps each transaction's lowest `line_no` regardless of arrival order, so a batch
    can be merged without reading existing data.
    """

    source = "raw_transactions"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        fills: FillValues,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output_dir)
        self.fills, self.rules = fills, rules
        self.cleaned = self.table(
            "cleaned",
            f"{TYPED_SCHEMA}, notes string, location string",
            keys=["transaction_id"],
            precedence=["line_no"],
        )
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS[self.source]}, {REJECT_REASONS_COLUMN} string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaning_result = clean(batch_df, self.rules, self.fills)
        run_concurrently(
            self.spark,
            lambda: self.cleaned.add(cleaning_result.cleaned, batch_id),
            lambda: self.quarantine.add(cleaning_result.rejected, batch_id),
        )

    def result(self) -> DataFrame:
        return self.cleaned.read()


class UploadIntakeStream(StreamJob):
    """Ingests records from new uploads and logs each upload's status. Uploads must arrive in `file_id` order.

    The status is `repeat` (same name and content as an earlier upload), `empty`, `bad_header` or `loaded`.
    """

    source = "ledger_files"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        lineage_schema = "file_id bigint, stage string, record_no int"
        self.records = self.table(
            "records",
            ", ".join([lineage_schema, *(f"{name} string" for name in RAW_COLUMNS)]),
        )
        self.rejected_records = self.table(
            "quarantine/records",
            f"{lineage_schema}, record string, {REJECT_REASONS_COLUMN} string",
        )
        self.rejected_files = self.table(
            "quarantine/files",
            "file_id bigint, file_name string, stage string, records array<string>, absent_columns array<string>",
        )
        self.register = self.table(
            "register",
            """file_id bigint, file_name string, digest string, status string,
            loaded_records bigint, rejected_records bigint""",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads_df = stage(self._with_status(batch_df, batch_id), "uploads")
        records = read_records(
            uploads_df.filter(F.col("status") == "loaded"), carry=["stage"]
        )
        counts_df = (
            union_all([records.accepted, records.rejected])
            .groupBy("file_id")
            .agg(
                F.count_if(F.isnull(REJECT_REASONS_COLUMN)).alias("loaded_records"),
                F.count(REJECT_REASONS_COLUMN).alias("rejected_records"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.records.add(records.accepted, batch_id),
            lambda: self.rejected_records.add(records.rejected, batch_id),
            lambda: self.rejected_files.add(
                uploads_df.filter(F.col("status") == "bad_header"), batch_id
            ),
            lambda: self.register.add(
                uploads_df.join(counts_df, "file_id", "left").fillna(0), batch_id
            ),
        )

    def _with_status(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        uploads_df = batch_df.withColumn("digest", F.sha2("content", 256))
        dedup_keys = ["file_name", "digest"]
        earliest_df = stage(
            uploads_df.groupBy(*dedup_keys).agg(F.min("file_id").alias("file_id")),
            "first-uploads",
        )
        existing_df = self.register.matching(
            earliest_df, dedup_keys, before=batch_id
        ).select(*dedup_keys)
        originals_df = join_null_safe(
            earliest_df, existing_df, dedup_keys, "left_anti"
        ).selectExpr("file_id", "true AS is_original")
        status = (
            F.when(F.isnull("is_original"), "repeat")
            .when(F.array_size("records") < 2, "empty")
            .when(F.array_size("absent_columns") > 0, "bad_header")
            .otherwise("loaded")
        )
        parsed_df = open_uploads(uploads_df.join(originals_df, "file_id", "left"))
        return parsed_df.withColumn("absent_columns", absent_columns()).withColumn(
            "status", status
        )

    def result(self) -> DataFrame:
        return self.register.read().drop("digest")
