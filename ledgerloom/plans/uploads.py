"""Ingest branch uploads into a single table of records."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ledger.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    type_handover,
)
from ledgerloom.ledger.schema import LEDGER_COLUMNS, RAW_COLUMNS
from ledgerloom.ledger.uploads import incomplete_headers, open_uploads, read_records
from ledgerloom.operators.ordering import number_rows
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import require_input, write_parquet
from ledgerloom.sources.scratch import scratch_scope


def read_upload_files(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Recursively read CSV files as uploads for the given stage, numbered by modification time and then path."""
    require_input(spark, path)
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_modification_time").alias("written"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(stage).alias("stage"),
        F.make_valid_utf8("value").alias("content"),
    )
    return number_rows(files_df, ["written", "file_name"], "file_id").drop("written")


def ingest_raw_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Ingest raw uploads as strings, write `records`, `quarantine` and `incomplete_headers`, and return the records."""
    return _ingest(
        uploads.filter(F.col("stage") == "raw"), RAW_COLUMNS, lambda df: df, output_dir
    )


def ingest_cleaned_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Ingest cleaned uploads like `ingest_raw_uploads`, but with typed columns. Unparseable values become null."""
    return _ingest(
        uploads.filter(F.col("stage") == "cleaned"),
        LEDGER_COLUMNS,
        type_handover,
        output_dir,
    )


@scratch_scope()
def clean_raw_uploads(
    uploads: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Ingest the raw uploads and clean them as one ledger, ordered by file ID and then record number.

    Also writes `cleaned`, which is returned, and `unreadable`. Both retain each row's source file and position.
    """
    result = clean(
        number_rows(
            ingest_raw_uploads(uploads, output_dir), ["file_id", "record_no"], "line_no"
        ),
        rules,
    )
    cleaned_df, _ = run_concurrently(
        uploads.sparkSession,
        lambda: write_parquet(result.cleaned, f"{output_dir}/cleaned"),
        lambda: write_parquet(result.rejected, f"{output_dir}/unreadable"),
    )
    return cleaned_df


@scratch_scope()
def _ingest(
    uploads: DataFrame,
    columns: Sequence[str],
    convert: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    parsed_uploads = open_uploads(uploads)
    records = read_records(parsed_uploads, columns)
    ingested_df, *_ = run_concurrently(
        uploads.sparkSession,
        lambda: write_parquet(convert(records.accepted), f"{output_dir}/records"),
        lambda: write_parquet(records.rejected, f"{output_dir}/quarantine"),
        lambda: write_parquet(
            incomplete_headers(parsed_uploads), f"{output_dir}/incomplete_headers"
        ),
    )
    return ingested_df
