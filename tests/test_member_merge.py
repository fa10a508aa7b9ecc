"""Tests for merging duplicate dimension members, using a synthetic warehouse small enough to verify by hand."""

from decimal import Decimal

import pytest

from ledgerloom.cli import main
from ledgerloom.errors import JobError
from ledgerloom.plans import merging
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.tables import table_path
from tests.made_up import write_tables
from tests.support import Stopped, stop

TABLES = {
    "dim_product": (
        "product_key product_name product_category",
        [
            (2, "velo", None),
            (1, "Vélo", None),
            (3, "Velo", "A"),
            (4, "velo ", "A"),
            (5, None, "A"),
            (6, None, "A"),
        ],
    ),
    "dim_segment": ("segment_key segment_name", [(1, "Shops")]),
    "dim_country": (
        "country_key country_name",
        [(1, "Perú"), (2, "PERU"), (3, "Perú")],
    ),
    "fact_sales": (
        "product_key country_key net_sales",
        [
            (1, 1, Decimal(1)),
            (2, 3, Decimal(2)),
            (2, 3, Decimal(2)),
            (6, 2, None),
            (99, None, Decimal(8)),
        ],
    ),
}


@pytest.fixture
def tables_dir(tmp_path_factory):
    rows_by_table = {
        table_name: [dict(zip(columns.split(), row)) for row in rows]
        for table_name, (columns, rows) in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("members"), rows_by_table)


def stored(spark, data_dir, table_names=TABLES):
    return {
        name: sorted(spark.read.parquet(table_path(data_dir, name)).collect(), key=str)
        for name in table_names
    }


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, tables_dir, tmp_path, monkeypatch
):
    def fail_on_fact_write(df, path):
        return (stop if "fact_sales" in path else write_parquet)(df, path)

    first_output_dir = str(tmp_path / "once")
    second_output_dir = str(tmp_path / "twice")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merging, "write_parquet", fail_on_fact_write)
        merging.run_member_merge(spark, tables_dir, first_output_dir)
    assert sorted(
        merging.run_member_merge(spark, tables_dir, first_output_dir).collect()
    ) == [
        ("dim_country", 1, "Perú", 2, 4, 5),
        ("dim_product", 1, "Vélo", 1, 3, 5),
        ("dim_product", 3, "Velo", 0, 0, 0),
        ("dim_product", 4, "velo ", 0, 0, 0),
        ("dim_product", 5, None, 0, 0, 0),
        ("dim_product", 6, None, 0, 1, 0),
        ("dim_segment", 1, "Shops", 0, 0, 0),
    ]
    replaced_keys, sales = stored(
        spark, first_output_dir, [merging.REPLACED_KEYS, "fact_sales"]
    ).values()
    assert replaced_keys == [
        ("dim_country", 2, 1),
        ("dim_country", 3, 1),
        ("dim_product", 2, 1),
    ]
    assert [(sale.product_key, sale.country_key) for sale in sales] == [(1, 1)] * 3 + [
        (6, 1),
        (99, None),
    ]
    assert main(["merge-members", first_output_dir, second_output_dir]) == 0
    assert stored(spark, second_output_dir) == stored(spark, first_output_dir)


def test_merge_rejects_input_dir_as_output(spark, tables_dir):
    with pytest.raises(JobError, match="other than their input"):
        merging.run_member_merge(spark, tables_dir, f"{tables_dir}/")
