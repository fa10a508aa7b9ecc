"""Tests for the CLI, run against the active Spark session."""

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.cli import main
from ledgerloom.plans.kpi_refresh import CommitIncrementalKpis
from ledgerloom.sources.tables import table_path
from ledgerloom.warehouse.kpis import kpi_view
from ledgerloom.warehouse.store import WarehouseStore
from tests.support import assert_same_rows, records, expected_rows_from_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ] == list(QUERIES)


def test_job_error_prints_message_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["run", str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1
    assert "input not found" in capsys.readouterr().err


def test_query_writes_full_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["query", "customer_profit_ranking", awkward_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        expected_rows_from_sql(awkward_dir, "customer_profit_ranking"),
    )


def test_ingests_ledger_directory_with_different_headers(spark, tmp_path):
    (tmp_path / "in" / "north").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text('transaction_id,cost\nT1,"1 234,50"\n')
    (tmp_path / "in" / "north" / "b.csv").write_text(
        "cost,extra,transaction_id\n7,x,T2\n"
    )
    assert main(["ingest", "cleaned", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    ingested_df = spark.read.parquet(str(tmp_path / "out" / "records")).select(
        "file_id", "transaction_id", "cost"
    )
    assert sorted(ingested_df.collect()) == [(1, "T1", 1234.5), (2, "T2", 7)]


def test_refreshed_kpis_match_warehouse_after_product_edits_and_sales_load(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    kpi_dir = str(tmp_path / "kpis")
    commands = [
        ["init-warehouse", awkward_dir, warehouse_dir],
        ["edit-products", table_path(awkward_dir, "product_changes"), warehouse_dir],
        ["refresh-kpis", warehouse_dir, kpi_dir],
        ["load-sales", table_path(awkward_dir, "sales_feed"), warehouse_dir],
        ["refresh-kpis", warehouse_dir, kpi_dir],
        ["refresh-kpis", warehouse_dir, kpi_dir],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert_same_rows(
        CommitIncrementalKpis(spark, kpi_dir).read().drop("new_rows"),
        records(kpi_view(WarehouseStore(spark, warehouse_dir).read())),
    )
