"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import os
import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.cli import STREAM_JOBS
from ledgerloom.ledger.fills import compute_fill_values
from ledgerloom.sources.tables import read_table, read_tables, stream_files
from ledgerloom.streaming.dashboard import CustomerStatusStream, OverspendAlertStream
from ledgerloom.warehouse.schema import FACT, TABLES
from tests import by_hand
from tests.made_up import create_arrow_table, create_input_df
from tests.support import (
    assert_same_rows,
    records,
    submit_test_jobs,
    expected_rows_from_sql,
    stop,
)

# Stream name -> (reference query, column the input must be ordered by, getter for one of its output tables).
SCENARIOS = {
    "clean": ("stream_clean_transactions", None, lambda job: job.cleaned),
    "uploads": (None, "file_id", lambda job: job.records),
    "measures": ("stream_dashboard_measures", None, lambda job: job.totals),
    "customer-status": ("stream_customer_status", None, lambda job: job.customers),
    "overspend-alerts": ("stream_overspend_alerts", "line_no", lambda job: job.alerts),
    "sales-kpis": ("stream_sales_kpis", None, lambda job: job.totals),
    "load-sales": ("stream_load_sales_feed", None, lambda job: job.store.stored[FACT]),
    "edit-products": (
        "stream_upsert_dim_product",
        "change_id",
        lambda job: job.store.rejected_changes,
    ),
    "feed-health": ("stream_feed_health", None, lambda job: job.hours),
}


def split_into_three_batches(rows, order):
    """Split rows into three batches, either shuffled or sorted by the `order` column with duplicates last."""
    rows = random.Random(3).sample(rows, len(rows))
    if order:
        position_by_key = {row[order]: position for position, row in enumerate(rows)}
        sort_keys = sorted(
            (position_by_key[row[order]] != position, row[order], position)
            for position, row in enumerate(rows)
        )
        rows = [rows[position] for *_, position in sort_keys]
    return (
        rows[: len(rows) // 5],
        rows[len(rows) // 5 : len(rows) // 2],
        rows[len(rows) // 2 :],
    )


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward, awkward_dir, tmp_path_factory):
    """Run streams over three batches, restarting after failures during the second and after the third is written."""
    root = tmp_path_factory.mktemp("streams")
    warehouse = read_tables(spark, awkward_dir, TABLES)
    side_inputs = {
        "clean": [
            compute_fill_values(read_table(spark, awkward_dir, "posted_transactions"))
        ],
        "sales-kpis": [warehouse],
    }

    def run_with_restarts(name):
        _, order, get_output_table = SCENARIOS[name]
        landing_dir = root / f"{name}-landing"
        source = STREAM_JOBS[name].source
        landing_dir.mkdir()
        for index, rows in enumerate(split_into_three_batches(awkward[source], order)):
            pq.write_table(
                create_arrow_table(source, rows), landing_dir / f"{index}.parquet"
            )
            os.utime(landing_dir / f"{index}.parquet", (index + 1, index + 1))

        def run_stream(stop_amid=None, stop_after=None):
            job = STREAM_JOBS[name](spark, str(root / name), *side_inputs.get(name, []))
            if hasattr(job, "store"):
                job.store.seed(warehouse)
            original_process = job.process

            def process_with_fault_injection(batch_df, batch_id):
                if batch_id == stop_amid:
                    get_output_table(job).add = stop
                original_process(batch_df, batch_id)
                if batch_id == stop_after:
                    stop()

            job.process = process_with_fault_injection
            job.catch_up(
                stream_files(spark, str(landing_dir), source, files_per_batch=1)
            )
            return job

        for failure_point in ({"stop_amid": 1}, {"stop_after": 2}):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream(**failure_point)
        return run_stream()

    yield from submit_test_jobs(request, run_with_restarts)


def test_alert_fires_at_fraction_of_cent_above_threshold(spark, tmp_path):
    amounts_by_customer = {
        "just above": ("0.02", "0.03"),
        "exactly on": ("0.04", "0.05"),
    }
    rows = [
        {"line_no": line_no, "date": date(2024, 1, 1), "customer_id": customer}
        | {"budget_amount": Decimal(budget), "actual_amount": Decimal(actual)}
        for line_no, (customer, (budget, actual)) in enumerate(
            amounts_by_customer.items()
        )
    ]
    job = OverspendAlertStream(spark, str(tmp_path), min_rows=1)
    job.process(create_input_df(spark, job.source, rows), 0)
    assert [alert.customer_id for alert in job.result().collect()] == ["just above"]


def test_late_arriving_file_with_old_mtime_is_processed(spark, awkward, tmp_path):
    job = CustomerStatusStream(spark, str(tmp_path / "status"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, mtime in {"new.parquet": 10**9, "old.parquet": 10**6}.items():
        pq.write_table(
            create_arrow_table(job.source, awkward[job.source][:1]), landing_dir / name
        )
        os.utime(landing_dir / name, (mtime, mtime))
        job.catch_up(stream_files(spark, str(landing_dir), job.source))
    assert job.result().first().transactions == 2


def check_cleaning(job, awkward_dir):
    fatal_lines = {
        row["line_no"]
        for row in expected_rows_from_sql(awkward_dir, "validate_raw_ledger")
        if row["fatal"]
    }
    assert sorted(row.line_no for row in job.quarantine.read().collect()) == sorted(
        fatal_lines
    )


def check_uploads(job, register):
    assert job.records.read().count() == sum(row["loaded_records"] for row in register)
    assert job.rejected_records.read().count() == sum(
        row["rejected_records"] for row in register
    )
    assert job.rejected_files.read().count() == sum(
        row["status"] == "bad_header" for row in register
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarted_stream_matches_batch_result(
    name, interrupted, awkward, awkward_dir, request
):
    job = interrupted[request.node.name].result()
    query = SCENARIOS[name][0]
    expected = (
        expected_rows_from_sql(awkward_dir, query)
        if query
        else by_hand.upload_register(awkward["ledger_files"])
    )
    result_df = job.result()
    if name == "load-sales":
        assert sorted(row["sales_key"] for row in records(result_df)) == sorted(
            row.pop("sales_key") for row in expected
        )
        result_df = result_df.drop("sales_key")
    assert expected
    assert_same_rows(result_df, expected)
    if name == "clean":
        check_cleaning(job, awkward_dir)
    if name == "uploads":
        check_uploads(job, expected)
