"""Command-line interface with one subcommand per job. Under `spark-submit`, jobs run on that session's cluster."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ledgerloom.catalog import JOB_AND_REPORT_QUERIES, QUERIES, STEP_QUERIES
from ledgerloom.errors import InputError, JobError
from ledgerloom.functions.parsing import MISSING_TOKENS
from ledgerloom.ledger.cleaning import CleaningRules
from ledgerloom.ledger.fills import load_fill_values
from ledgerloom.plans.cleaning import read_raw_ledger, run_cleaning
from ledgerloom.plans.dashboard import run_dashboard_export
from ledgerloom.plans.end_to_end import run_ledger_to_dashboard
from ledgerloom.plans.history import LedgerHistory
from ledgerloom.plans.kpi_refresh import CommitIncrementalKpis
from ledgerloom.plans.layout import write_layouts
from ledgerloom.plans.loading import open_warehouse, run_product_upsert, run_sales_load
from ledgerloom.plans.merging import run_member_merge
from ledgerloom.plans.period_report import daily_sales
from ledgerloom.plans.publishing import publish
from ledgerloom.plans.uploads import (
    clean_raw_uploads,
    ingest_cleaned_uploads,
    read_upload_files,
)
from ledgerloom.session import build_session
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.scratch import scratch_scope
from ledgerloom.sources.tables import read_parquet_batch, read_tables, stream_files
from ledgerloom.streaming.dashboard import (
    CustomerStatusStream,
    MeasuresStream,
    OverspendAlertStream,
)
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.ledger import CleaningStream, UploadIntakeStream
from ledgerloom.streaming.sales import (
    FeedHealthStream,
    ProductChangeStream,
    SalesKpiStream,
    SalesLoadStream,
)
from ledgerloom.warehouse.schema import FACT, TABLES
from ledgerloom.warehouse.store import WarehouseStore

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "clean": CleaningStream,
    "uploads": UploadIntakeStream,
    "measures": MeasuresStream,
    "customer-status": CustomerStatusStream,
    "overspend-alerts": OverspendAlertStream,
    "sales-kpis": SalesKpiStream,
    "load-sales": SalesLoadStream,
    "edit-products": ProductChangeStream,
    "feed-health": FeedHealthStream,
}


def _clean(
    spark: SparkSession,
    raw_csv: str,
    output_dir: str,
    date_pattern: str | None,
    **options,
) -> None:
    """Clean a raw CSV ledger."""
    run_cleaning(
        spark,
        raw_csv,
        output_dir,
        rules=CleaningRules(date_pattern=date_pattern),
        **options,
    )


def _export_dashboard(
    spark: SparkSession, cleaned_csv: str, output_dir: str, keep_tokens: bool, **options
) -> None:
    """Export the star schema and KPIs of a cleaned CSV ledger."""
    missing_tokens = () if keep_tokens else MISSING_TOKENS
    run_dashboard_export(
        spark, cleaned_csv, output_dir, missing_tokens, **options
    ).show(vertical=True)


def _run_pipeline(
    spark: SparkSession, raw_csv: str, output_dir: str, date_pattern: str | None
) -> None:
    """Clean a raw CSV ledger and export its dashboard, resuming any interrupted run."""
    rules = CleaningRules(date_pattern=date_pattern)
    run_ledger_to_dashboard(spark, raw_csv, output_dir, rules).show(vertical=True)


@scratch_scope()
def _ingest(spark: SparkSession, stage: str, uploads_dir: str, output_dir: str) -> None:
    """Ingest a directory of CSV ledgers with differing headers into one table, cleaning raw uploads."""
    job = clean_raw_uploads if stage == "raw" else ingest_cleaned_uploads
    job(read_upload_files(spark, uploads_dir, stage), output_dir)


@scratch_scope()
def _merge_history(
    spark: SparkSession, posted: str, raw_csv: str, output_dir: str
) -> None:
    """Clean a raw CSV ledger and merge it into the ledger history, which is seeded from the posted ledger."""
    history = LedgerHistory(spark, output_dir)
    history.seed(read_parquet_batch(spark, posted, "posted_transactions"))
    history.merge(read_raw_ledger(spark, raw_csv))


def _init_warehouse(spark: SparkSession, tables_dir: str, warehouse: str) -> None:
    """Initialize a warehouse by copying six Parquet tables."""
    WarehouseStore(spark, warehouse).seed(read_tables(spark, tables_dir, TABLES))


def _load_sales(
    spark: SparkSession, feed: str, warehouse: str, load_time: datetime | None
) -> None:
    """Load a sales feed into the warehouse."""
    run_sales_load(spark, feed, warehouse, load_time or datetime.now())


def _merge_product_changes(spark: SparkSession, changes: str, warehouse: str) -> None:
    """Upsert product changes into the warehouse."""
    run_product_upsert(spark, changes, warehouse)


def _refresh_kpis(spark: SparkSession, warehouse: str, output_dir: str) -> None:
    """Refresh the materialized sales KPI view, building it on the first run."""
    CommitIncrementalKpis(spark, output_dir).refresh(open_warehouse(spark, warehouse))


def _optimize_layout(spark: SparkSession, warehouse: str, output_dir: str) -> None:
    """Write copies of the fact table optimized for reads by date and product, and by segment and country."""
    write_layouts(open_warehouse(spark, warehouse).table(FACT), output_dir)


def _publish(
    spark: SparkSession, warehouse: str, database: str, output_dir: str, strict: bool
) -> None:
    """Publish the warehouse's valid rows and KPI view as a database."""
    publish(
        spark, open_warehouse(spark, warehouse).read(), database, output_dir, strict
    ).show()


def _report_period(
    spark: SparkSession,
    published: str,
    first_day: date,
    last_day: date,
    output: str | None,
) -> None:
    """Report year-over-year daily sales for a date range from a published warehouse directory."""
    report = daily_sales(spark, published, first_day, last_day)
    (write_parquet(report, output) if output else report).orderBy("date").show(
        (last_day - first_day).days + 1
    )


def _merge_duplicate_members(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> None:
    """Merge duplicate products, segments and countries, and remap their sales to the surviving keys."""
    run_member_merge(spark, tables_dir, output_dir).filter("merged_members > 0").show(
        truncate=False
    )


def _run_stream(
    spark: SparkSession,
    job: str,
    landing_dir: str,
    output_dir: str,
    every: str | None,
    files_per_batch: int | None,
    using: str | None,
) -> None:
    """Run a streaming job over the Parquet files in a landing directory."""
    side_inputs = {
        "clean": lambda: load_fill_values(spark.read.parquet(using)),
        "sales-kpis": lambda: open_warehouse(spark, using).read(),
    }
    if job in side_inputs and not using:
        raise InputError(f"the {job} stream needs --using")
    if job in ("load-sales", "edit-products"):
        open_warehouse(spark, output_dir)
    stream = STREAM_JOBS[job](
        spark, output_dir, *([side_inputs[job]()] if job in side_inputs else [])
    )
    stream.start(
        stream_files(spark, landing_dir, stream.source, files_per_batch), every
    ).awaitTermination()


@scratch_scope()
def _run_query(
    spark: SparkSession, name: str, tables_dir: str, output: str | None
) -> None:
    """Run a named query over a directory of Parquet tables."""
    result = QUERIES[name](spark, tables_dir)
    (write_parquet(result, output) if output else result).show(truncate=False)


_ARGUMENTS = {
    "stage": {"choices": ("raw", "cleaned")},
    "job": {"choices": STREAM_JOBS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "a query shown by `list`"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "--strict": {
        "action": "store_true",
        "help": "fail, writing only the quarantine, if any row is rejected",
    },
    "--date-pattern": {
        "help": "a Spark datetime pattern such as dd/MM/yyyy, `auto` for the notation of most dates, "
        "or `first` for that of the first date (default: year-month-day)"
    },
    "--group-mark": {
        "default": " ",
        "help": "between thousands in the display copy (default: a space)",
    },
    "--decimal-mark": {
        "default": ",",
        "help": "before the cents in the display copy (default: a comma)",
    },
    "--keep-tokens": {
        "action": "store_true",
        "help": "take text such as NA as a value, not as missing",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "the time stamped on new rows (default: now)",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int},
    "--using": {
        "help": "the stored fill values for `clean`, or the stored warehouse for `sales-kpis`"
    },
    "--output": {"help": "write the whole result here as Parquet"},
}
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "clean": (
        _clean,
        "raw_csv output_dir --strict --date-pattern --group-mark --decimal-mark",
    ),
    "dashboard": (
        _export_dashboard,
        "cleaned_csv output_dir --keep-tokens --date-pattern",
    ),
    "run": (_run_pipeline, "raw_csv output_dir --date-pattern"),
    "ingest": (_ingest, "stage uploads_dir output_dir"),
    "merge-history": (_merge_history, "posted raw_csv output_dir"),
    "init-warehouse": (_init_warehouse, "tables_dir warehouse"),
    "load-sales": (_load_sales, "feed warehouse --load-time"),
    "edit-products": (_merge_product_changes, "changes warehouse"),
    "refresh-kpis": (_refresh_kpis, "warehouse output_dir"),
    "lay-out": (_optimize_layout, "warehouse output_dir"),
    "publish": (_publish, "warehouse database output_dir --strict"),
    "report-period": (_report_period, "published first_day last_day --output"),
    "merge-members": (_merge_duplicate_members, "tables_dir output_dir"),
    "stream": (
        _run_stream,
        "job landing_dir output_dir --every --files-per-batch --using",
    ),
    "query": (_run_query, "name tables_dir --output"),
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Financial ledger and sales warehouse jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for heading, queries in {
            "Jobs and reports": JOB_AND_REPORT_QUERIES,
            "Single steps": STEP_QUERIES,
        }.items():
            print(
                heading,
                *(
                    f"  {name:30} {_get_doc_summary(query)}"
                    for name, query in queries.items()
                ),
                sep="\n",
            )
        return 0
    try:
        _COMMANDS[command][0](build_session(), **args)
    except JobError as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return 1
    return 0
