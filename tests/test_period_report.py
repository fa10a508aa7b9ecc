"""Tests for period reports over different date ranges of one published warehouse."""

from datetime import date

import pytest

from ledgerloom.cli import main
from ledgerloom.errors import InputError
from ledgerloom.plans.period_report import daily_sales
from ledgerloom.plans.publishing import publish
from ledgerloom.sources.tables import read_tables
from ledgerloom.warehouse.schema import FACT, TABLES
from tests.support import assert_same_rows, records, expected_rows_from_sql


@pytest.fixture(scope="module")
def published(spark, sample_dir, tmp_path_factory):
    """Publish a warehouse and corrupt its fact partitions before October 2019 so that reading any of them fails."""
    location = tmp_path_factory.mktemp("published")
    publish(spark, read_tables(spark, sample_dir, TABLES), "reported_on", str(location))
    out_of_range_files = [
        file
        for file in (location / FACT).glob("*/part-*")
        if file.parent.name < "month_key=201910"
    ]
    assert out_of_range_files
    for file in out_of_range_files:
        file.write_text("not Parquet")
    return str(location)


def test_report_command_prunes_month_partitions(spark, sample_dir, published, tmp_path):
    assert (
        main(
            [
                "report-period",
                published,
                "2020-10-01",
                "2020-12-31",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        expected_rows_from_sql(sample_dir, "report_published_period"),
    )


def test_daily_metrics_are_independent_of_report_period(spark, published):
    short_report, long_report = (
        records(
            daily_sales(spark, published, *period)
            .drop("net_sales_to_date")
            .orderBy("date")
        )
        for period in (
            (date(2020, 12, 30), date(2021, 1, 2)),
            (date(2020, 10, 1), date(2021, 12, 31)),
        )
    )
    assert len(short_report) == 4 and all(row in long_report for row in short_report)
    assert [row["prior_net_sales"] for row in long_report[364:]] == [
        row["net_sales"] for row in long_report[:-364]
    ]


def test_date_outside_calendar_returns_zeros(spark, published):
    day = date(2030, 1, 1)
    assert daily_sales(spark, published, day, day).collect() == [
        (day, 0, 0, 0, 0, 0, 0)
    ]


def test_rejects_reversed_date_range_and_missing_warehouse(spark, published, tmp_path):
    with pytest.raises(InputError, match="before its first day"):
        daily_sales(spark, published, date(2020, 2, 1), date(2020, 1, 1))
    with pytest.raises(InputError, match="not found"):
        daily_sales(spark, str(tmp_path), date(2020, 1, 1), date(2020, 1, 1))
