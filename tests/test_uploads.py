"""Test that upload parsing matches Python's `csv` module."""

import pytest

from ledgerloom.ledger.schema import AMOUNT_COLUMNS, LEDGER_COLUMNS
from ledgerloom.plans import queries
from ledgerloom.plans.uploads import ingest_raw_uploads
from ledgerloom.streaming.queries import stream_ledger_file_intake
from tests import by_hand
from tests.made_up import create_input_df, write_tables
from tests.support import assert_same_rows, run_duckdb_query, expected_rows_from_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def write_raw_ledger(output_dir, records):
    """Write the records as a raw ledger table so the reference cleaning SQL can run against them."""
    return write_tables(
        output_dir,
        {
            "raw_transactions": [
                {"line_no": line_no, **record}
                for line_no, record in enumerate(records, 1)
            ]
        },
    )


def test_ingests_raw_uploads(spark, data_dir):
    expected = by_hand.uploaded_records(
        run_duckdb_query(data_dir, "FROM ledger_files"), "raw"
    )
    assert_same_rows(queries.ingest_raw_ledger_files(spark, data_dir), expected)


def test_ingests_cleaned_uploads(spark, data_dir, tmp_path):
    expected = by_hand.uploaded_records(
        run_duckdb_query(data_dir, "FROM ledger_files"), "cleaned"
    )
    parsed_field_by_column = {"date": "day", **dict.fromkeys(AMOUNT_COLUMNS, "amount")}
    parsed_field_by_column |= dict.fromkeys(
        ["claim_flag", "churn_flag", "orders_count"], "whole_number"
    )
    for field in expected_rows_from_sql(
        write_raw_ledger(tmp_path, expected), "raw_fields"
    ):
        record = expected[field["line_no"] - 1]
        name = field["column_name"]
        if name == "notes":
            del record[name]
        elif name in parsed_field_by_column:
            record[name] = (
                None
                if "NA " in (field["text"] or "")
                else field[parsed_field_by_column[name]]
            )
    assert_same_rows(queries.ingest_cleaned_ledger_files(spark, data_dir), expected)


def test_raw_uploads_are_cleaned_as_one_ledger(spark, data_dir, tmp_path):
    ledger_dir = write_raw_ledger(
        tmp_path,
        by_hand.uploaded_records(
            run_duckdb_query(data_dir, "FROM ledger_files"), "raw"
        ),
    )
    cleaned_df = queries.clean_uploaded_ledgers(spark, data_dir).select(
        "line_no", *LEDGER_COLUMNS, "notes", "location"
    )
    assert_same_rows(
        cleaned_df, expected_rows_from_sql(ledger_dir, "clean_transactions")
    )


def test_upload_register_matches_reference(spark, data_dir):
    assert_same_rows(
        stream_ledger_file_intake(spark, data_dir),
        by_hand.upload_register(run_duckdb_query(data_dir, "FROM ledger_files")),
    )


def test_malformed_files_are_reported_without_affecting_other_files(spark, tmp_path):
    # Synthetic malformed files: an unclosed quote followed by many lines, stray quotes, and a duplicate column.
    malformed_csvs = [
        'date,cost\n"open,' + "x,\n" * 50_000,
        'date\n"a"b"\n"',
        "date,date\n1,2",
    ]
    parseable_csv = 'notes,date\n5" pipe\rend,1\n1,2,3\n"' + '""' * 50_000 + '"'
    uploads = [
        {"file_id": file_id, "file_name": "f", "stage": "raw", "content": content}
        for file_id, content in enumerate(
            [parseable_csv, ",".join(LEDGER_COLUMNS), None, *malformed_csvs]
        )
    ]
    records_df = ingest_raw_uploads(
        create_input_df(spark, "ledger_files", uploads), str(tmp_path)
    )
    notes = dict(
        records_df.filter("file_id = 0").select("record_no", "notes").collect()
    )
    assert notes == {1: '5" pipe\rend', 3: '"' * 50_000}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.filter("file_id = 0").collect() == [
        (0, 2, "1,2,3", "surplus_fields")
    ]
    missing_columns = {
        row.file_id: row.absent_columns
        for row in spark.read.parquet(str(tmp_path / "incomplete_headers")).collect()
    }
    assert missing_columns.keys() == {0, 3, 4, 5} and missing_columns[0] == [
        name for name in LEDGER_COLUMNS if name != "date"
    ]
