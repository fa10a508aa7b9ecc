"""Tests for per-ledger date format detection against a `strptime` reference implementation."""

import re
from contextlib import suppress
from datetime import date, datetime
from itertools import groupby, product

import pytest

from ledgerloom.ledger.cleaning import CleaningRules
from ledgerloom.ledger.date_formats import parse_upload_dates
from ledgerloom.ledger.schema import LEDGER_COLUMNS
from ledgerloom.plans.cleaning import run_cleaning
from ledgerloom.plans.dashboard import read_cleaned_ledger
from ledgerloom.sources.scratch import literal_table
from tests.support import assert_same_rows, column

DATE_PATTERNS = {
    "Y-M-D": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "Y/M/D": (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    "M/D/Y": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "D/M/Y": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "YMD": (r"\d{8}", "%Y%m%d"),
}


def parse_candidate_dates(text):
    """Map each format that matches the text to its parsed date, in priority order."""
    dates_by_format = {}
    for (format_name, (regex, date_format)), time_format in product(
        DATE_PATTERNS.items(), ("", " %H:%M", " %H:%M:%S")
    ):
        if re.fullmatch(regex + r"( \d\d:\d\d(:\d\d)?)?", text or "", re.ASCII):
            with suppress(ValueError):
                dates_by_format[format_name] = datetime.strptime(
                    text, date_format + time_format
                ).date()
    return dates_by_format


def expected_date_rows(records):
    """Yield the expected rows for (file_id, position, text) records, which must be grouped by file and in order."""
    for file_id, file_records in groupby(records, lambda record: record[0]):
        raw_dates = {position: text for _, position, text in file_records}
        first_raw_date = next(filter(None, raw_dates.values()), None)
        format_name = first_raw_date and next(
            iter(parse_candidate_dates(first_raw_date)), "mixed"
        )
        for position, text in raw_dates.items():
            parsed_date = (
                next(iter(parse_candidate_dates(text).values()), None)
                if format_name == "mixed"
                else parse_candidate_dates(text).get(format_name)
            )
            yield {
                "file_id": file_id,
                "position": position,
                "raw_date": text,
                "date_format": format_name,
                "date": parsed_date,
            }


def test_format_detection_with_each_edge_case_as_first_date(spark_at_scale):
    # Synthetic dates, many of them deliberately malformed.
    raw_dates = [
        "2024-2-29",
        "2025-02-29",
        "2025/3/4 23:59",
        "3/4/2025",
        "13/4/2025 00:00:59",
        "20250304",
        "2025034",
    ]
    raw_dates += [
        "0000-01-01",
        "0001-1-1",
        "2025-03-04 24:00",
        "2025-03-04 1:00",
        "2025-03-04 10:00:60",
        "20251304",
    ]
    raw_dates += [
        " 2025-03-04",
        "2025-03-04\n",
        "2025-03-04T10:00",
        "２０２５-03-04",
        "1582-10-10",
        "31/2/2025",
    ]
    ledgers = [[None, first_raw_date, *raw_dates] for first_raw_date in raw_dates] + [
        [None, None]
    ]
    records = [
        (file_id, *record)
        for file_id, ledger in enumerate(ledgers)
        for record in enumerate(ledger, 1)
    ]
    result_df = parse_upload_dates(
        literal_table(
            spark_at_scale, records, "file_id long, record_no int, date string"
        )
    )
    assert_same_rows(result_df, list(expected_date_rows(records)))


def test_inferring_format_from_first_date_is_opt_in_for_both_jobs(spark, tmp_path):
    raw_dates = [
        "N/A",
        "13/04/2025",
        "03/04/2025 10:30",
        "2025-04-05",
        "2025-04-06",
        "2025-04-07",
    ]
    base_row = dict.fromkeys(LEDGER_COLUMNS, "1")
    rows = [
        base_row | {"transaction_id": f"T{n}", "date": raw_date}
        for n, raw_date in enumerate(raw_dates)
    ]
    path = tmp_path / "ledger.csv"
    path.write_text(
        "\n".join(map(",".join, [LEDGER_COLUMNS, *(row.values() for row in rows)]))
    )
    latest_date = date(2025, 4, 13)
    earlier_date = date(2025, 4, 3)
    default_df, detected_df = (
        read_cleaned_ledger(spark, str(path), date_pattern=pattern)
        for pattern in (None, "first")
    )
    assert default_df.columns == detected_df.columns
    assert column(default_df, "date", "transaction_id")[:4] == [
        None,
        None,
        None,
        date(2025, 4, 5),
    ]
    assert column(detected_df, "date", "transaction_id") == [
        None,
        latest_date,
        earlier_date,
        None,
        None,
        None,
    ]
    cleaned_df = run_cleaning(
        spark,
        str(path),
        str(tmp_path / "out"),
        rules=CleaningRules(date_pattern="first"),
    )
    assert column(cleaned_df, "date", "transaction_id") == [
        latest_date,
        latest_date,
        earlier_date,
        latest_date,
        latest_date,
        latest_date,
    ]
