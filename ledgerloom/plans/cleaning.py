"""Cleaning job: read a raw CSV ledger and write cleaned, display-formatted and quarantine outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import RejectedRowsError
from ledgerloom.ledger.cleaning import DEFAULT_RULES, CleaningRules, clean
from ledgerloom.ledger.repairs import format_amounts
from ledgerloom.ledger.schema import LEDGER_COLUMNS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.csv_files import RECORD_FAULT, read_text_csv, write_csv
from ledgerloom.sources.scratch import scratch_scope, stage
from ledgerloom.sources.tables import require_columns

CLEANED, DISPLAY, QUARANTINE = OUTPUTS = ("cleaned", "display", "quarantine")


def read_raw_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV ledger with a header as strings. `line_no` defines row order and defaults to file order if absent."""
    raw_df = read_text_csv(spark, path, number_as="line_no")
    require_columns(raw_df, LEDGER_COLUMNS, path)
    # Use try_cast for malformed records: `line_no` may hold arbitrary text, and they are rejected anyway.
    line_no = F.col("line_no")
    is_well_formed = F.isnull(RECORD_FAULT)
    return raw_df.withColumn(
        "line_no",
        F.when(is_well_formed, line_no.cast("bigint")).otherwise(
            line_no.try_cast("bigint")
        ),
    )


def export_display(
    ledger_df: DataFrame, folder: str, group_mark: str = " ", decimal_mark: str = ","
) -> DataFrame:
    """Write a typed ledger as CSV with amounts formatted for display, and return the written data."""
    return write_csv(
        format_amounts(ledger_df, group_mark=group_mark, decimal_mark=decimal_mark),
        folder,
    )


@scratch_scope()
def run_cleaning(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    strict: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
    group_mark: str = " ",
    decimal_mark: str = ",",
) -> DataFrame:
    """Write `cleaned`, `display` and `quarantine` under `output_dir`, and return the `cleaned` output.

    In strict mode, if any row is rejected, write only the quarantine and raise `RejectedRowsError`.
    """
    result = clean(read_raw_ledger(spark, raw_path), rules)

    def write_quarantine() -> DataFrame:
        return write_csv(result.rejected, f"{output_dir}/{QUARANTINE}")

    def write_ledgers() -> DataFrame:
        ledger_df = stage(result.cleaned, "cleaned")
        written_df, _ = run_concurrently(
            spark,
            lambda: write_csv(ledger_df, f"{output_dir}/{CLEANED}"),
            lambda: export_display(
                ledger_df, f"{output_dir}/{DISPLAY}", group_mark, decimal_mark
            ),
        )
        return written_df

    if strict and not result.rejected.isEmpty():
        raise RejectedRowsError(
            f"{write_quarantine().count()} rows rejected; see {output_dir}/{QUARANTINE}"
        )
    cleaned_df, _ = run_concurrently(spark, write_ledgers, write_quarantine)
    return cleaned_df
