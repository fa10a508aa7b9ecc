"""Dashboard job: read a cleaned CSV ledger and export the star schema as CSV and the KPIs as JSON."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.dashboard.kpis import DISPLAY_NAMES, compute_financial_kpis
from ledgerloom.dashboard.measures import MEASURE_FORMULAS
from ledgerloom.dashboard.rollups import build_rollups
from ledgerloom.dashboard.star import StarSchema, build_star
from ledgerloom.errors import InputError
from ledgerloom.functions.parsing import MISSING_TOKENS
from ledgerloom.ledger.cleaning import type_handover
from ledgerloom.ledger.repairs import BY_FIRST_DATE
from ledgerloom.ledger.schema import LEDGER_COLUMNS
from ledgerloom.session import limit_codegen_method_size, run_concurrently
from ledgerloom.sources.csv_files import RECORD_FAULT, read_text_csv, write_csv
from ledgerloom.sources.files import replacing
from ledgerloom.sources.scratch import SECTION_COLUMN, scratch_scope, stage
from ledgerloom.sources.tables import require_columns

METRICS = "metrics"
OUTPUTS = (*StarSchema._fields, METRICS)
_FILE_POSITION_COLUMN = "_position_on_file"


def read_cleaned_ledger(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Parse a CSV ledger with a header once into typed columns. Unparseable values and `missing_tokens` become null.

    Raises `InputError` if a record has extra fields or an unclosed quote, since its columns would be misaligned.
    """
    raw_df = read_text_csv(
        spark,
        path,
        number_as=_FILE_POSITION_COLUMN if date_pattern == BY_FIRST_DATE else None,
    )
    require_columns(raw_df, LEDGER_COLUMNS, path)
    order_by = "line_no" if "line_no" in raw_df.columns else _FILE_POSITION_COLUMN
    order_cols = (
        [F.col(order_by).try_cast("bigint")] if order_by in raw_df.columns else []
    )
    typed_df = type_handover(
        raw_df.select(*order_cols, *LEDGER_COLUMNS, RECORD_FAULT),
        missing_tokens,
        date_pattern,
        order_by,
    )
    with limit_codegen_method_size(spark):
        ledger_df = stage(
            typed_df.withColumn(SECTION_COLUMN, F.isnotnull(RECORD_FAULT)).drop(
                _FILE_POSITION_COLUMN, RECORD_FAULT
            ),
            "ledger",
        )
    if malformed_count := ledger_df.filter(SECTION_COLUMN).count():
        raise InputError(
            f"{path} has {malformed_count} records with an unclosed quote or with more fields than its header"
        )
    return ledger_df.drop(SECTION_COLUMN)


def write_star(star: StarSchema, output_dir: str) -> StarSchema:
    """Write each star schema table as CSV to `output_dir/<name>`, and return the written tables."""
    write_tasks = (
        partial(write_csv, df, f"{output_dir}/{name}")
        for name, df in star._asdict().items()
    )
    return StarSchema(
        *run_concurrently(star.fact_transactions.sparkSession, *write_tasks)
    )


def write_metrics(kpis_df: DataFrame, output_dir: str) -> None:
    """Write one JSON object with the KPIs keyed by display name, including nulls, and the measure formulas."""
    formulas = F.struct(
        *(F.lit(formula).alias(name) for name, formula in MEASURE_FORMULAS.items())
    )
    metrics_df = kpis_df.withColumnsRenamed(DISPLAY_NAMES).withColumn(
        "_formulas", formulas
    )
    with replacing(kpis_df.sparkSession, f"{output_dir}/{METRICS}") as path:
        metrics_df.write.json(path, mode="append", ignoreNullFields=False)


def read_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published KPIs as a single-row DataFrame."""
    schema = ", ".join(
        f"`{display_name}` {'bigint' if name == 'total_customers' else 'double'}"
        for name, display_name in DISPLAY_NAMES.items()
    )
    return spark.read.json(f"{output_dir}/{METRICS}", schema, mode="FAILFAST").toDF(
        *DISPLAY_NAMES
    )


@scratch_scope()
def run_dashboard_export(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Write the star schema and `metrics` under `output_dir`, and return the published KPIs.

    The entire input is read and validated first, so invalid input leaves existing outputs unchanged.
    """
    ledger_df = read_cleaned_ledger(spark, ledger_path, missing_tokens, date_pattern)
    rollups = build_rollups(ledger_df)
    run_concurrently(
        spark,
        lambda: write_star(build_star(ledger_df, rollups), output_dir),
        lambda: write_metrics(
            compute_financial_kpis(ledger_df, rollups=rollups), output_dir
        ),
    )
    return read_metrics(spark, output_dir)
