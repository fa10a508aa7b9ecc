"""Tests for the warehouse jobs: persisted outputs, idempotent reruns and failure recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom.errors import JobError, RejectedRowsError
from ledgerloom.plans import layout
from ledgerloom.plans.kpi_refresh import FileIncrementalKpis
from ledgerloom.plans.publishing import publish
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.warehouse import audits, queries
from ledgerloom.warehouse.feed import apply_defaults
from ledgerloom.warehouse.kpis import kpi_view
from ledgerloom.warehouse.queries import LOAD_TIME
from ledgerloom.warehouse.schema import FACT, NATURAL_KEYS, TABLES
from ledgerloom.warehouse.store import WarehouseStore
from tests.made_up import create_input_df
from tests.support import (
    Stopped,
    assert_same_rows,
    get_data_file_mtimes,
    get_physical_plan,
    records,
    expected_rows_from_sql,
    stop,
)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return read_tables(spark, awkward_dir, TABLES)


@pytest.fixture
def store(spark, warehouse, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    store.seed(warehouse)
    return store


def test_publish_is_idempotent_and_output_passes_audits(spark, sample_dir, tmp_path):
    warehouse = read_tables(spark, sample_dir, TABLES)
    for _ in range(2):
        totals_df = publish(spark, warehouse, "published_twice", str(tmp_path))
        assert_same_rows(
            totals_df, expected_rows_from_sql(sample_dir, "publish_warehouse")
        )
    published = {name: spark.table(f"published_twice.{name}") for name in TABLES}
    assert (
        audits.key_violations(published).isEmpty()
        and audits.find_orphan_keys(published).isEmpty()
    )
    assert (
        audits.oversized_values(published).isEmpty()
        and audits.null_counts(published).filter("NOT passed").isEmpty()
    )
    assert_same_rows(
        spark.table("published_twice.sales_kpis"), records(kpi_view(published))
    )
    schema_rows = spark.sql("DESCRIBE published_twice.dim_discount_band").take(4)
    assert [row.data_type for row in schema_rows] == [
        "bigint",
        "varchar(20)",
        "decimal(5,2)",
        "decimal(5,2)",
    ]
    file_spans_df = (
        published[FACT]
        .groupBy(F.input_file_name())
        .agg((F.max("date_key") - F.min("date_key")).alias("span"))
    )
    assert (
        published[FACT].columns == warehouse[FACT].columns
        and file_spans_df.filter("span > 30").isEmpty()
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / FACT))
    assert (
        quarantine_df.count()
        == totals_df.filter(F.col("table_name") == FACT).first().rejected_rows
    )
    with pytest.raises(JobError, match="already exists outside"):
        publish(spark, warehouse, "published_twice", str(tmp_path / "elsewhere"))


def test_strict_publish_with_rejected_rows_creates_no_database(
    spark, warehouse, tmp_path
):
    with pytest.raises(RejectedRowsError):
        publish(spark, warehouse, "never_published", str(tmp_path), strict=True)
    assert not spark.catalog.databaseExists("never_published")
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "dim_discount_band")
    )
    reasons_df = quarantine_df.select("discount_band_key", "reject_reasons")
    assert dict(reasons_df.collect()) == {
        2: "null:band_name",
        5: "too_long:band_name;too_large:max_discount",
    }


def test_kpi_view_can_be_queried_by_name(spark, awkward_dir):
    queries.sales_kpi_view(spark, awkward_dir)
    assert_same_rows(
        spark.sql("SELECT * FROM sales_kpis"),
        expected_rows_from_sql(awkward_dir, "sales_kpi_view"),
    )


def test_merged_names_view_can_be_queried_by_name(spark, awkward_dir):
    queries.sales_kpis_merged_names(spark, awkward_dir)
    assert_same_rows(
        spark.sql("SELECT * FROM sales_kpis_merged_names"),
        expected_rows_from_sql(awkward_dir, "sales_kpis_merged_names"),
    )


def test_sales_are_loaded_exactly_once_after_failed_fact_write(
    spark, awkward_dir, warehouse, store, monkeypatch
):
    feed_df = read_table(spark, awkward_dir, "sales_feed")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.stored[FACT], "add", stop)
        store.load_sales(feed_df, LOAD_TIME)
    dimension_counts = {name: store.table(name).count() for name in NATURAL_KEYS}
    for _ in range(2):
        store.load_sales(feed_df, LOAD_TIME)

    expected = expected_rows_from_sql(awkward_dir, "load_sales_feed")
    assert_same_rows(store.loaded_sales(), expected)
    assert dimension_counts == {
        name: store.table(name).count() for name in NATURAL_KEYS
    }
    assert store.table(FACT).exceptAll(warehouse[FACT]).count() == len(expected)
    assert warehouse[FACT].exceptAll(store.table(FACT)).isEmpty()
    assert store.rejected_sales.read().count() == feed_df.distinct().count() - len(
        expected
    )
    assert LOAD_TIME in {row.record_created for row in store.table(FACT).collect()}


@pytest.mark.parametrize("dimension", NATURAL_KEYS)
def test_extending_dimension_is_idempotent(
    spark, awkward_dir, warehouse, tmp_path, dimension
):
    store = WarehouseStore(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "sales_feed")
    store.seed({dimension: warehouse[dimension]})
    inserted_df = store.extend(dimension, feed_df, LOAD_TIME)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        store.extend(dimension, feed_df, LOAD_TIME).isEmpty()
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )
    assert_same_rows(
        store.table(dimension), records(warehouse[dimension].union(inserted_df))
    )


def test_missing_feed_column_gets_default_value(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "sales_feed").drop("discounts", "omitted")
    assert apply_defaults(feed_df, LOAD_TIME).select(
        "discounts", "defaults_applied"
    ).distinct().collect() == [(0, 1)]


def test_product_upsert_is_idempotent_when_old_batch_is_replayed(
    spark, awkward_dir, warehouse, store
):
    changes_df = read_table(spark, awkward_dir, "product_changes")
    snapshot_df = store.table("dim_product")
    for batch_df in (changes_df, changes_df.filter("change_id < 90")):
        store.edit_products(batch_df)
        assert_same_rows(
            store.table("dim_product"),
            expected_rows_from_sql(awkward_dir, "upsert_dim_product"),
        )
    assert_same_rows(snapshot_df, records(warehouse["dim_product"]))
    assert store.rejected_changes.read().count() == changes_df.distinct().count() - len(
        expected_rows_from_sql(awkward_dir, "valid_product_changes")
    )


def test_quarantines_out_of_order_changes_but_not_replays(spark, store):
    def make_change(change_id):
        values = {
            "product_key": 9999,
            "product_name": f"name {change_id}",
            "changed_at": datetime(2021, 1, 9 - change_id),
        }
        return {"change_id": change_id} | values

    for change_ids in ([5], [7], [3, 5], [3, 7]):
        store.edit_products(
            create_input_df(
                spark, "product_changes", list(map(make_change, change_ids))
            )
        )
    assert (
        store.table("dim_product").filter("product_key = 9999").first().product_name
        == "name 7"
    )
    quarantine_df = store.rejected_changes.read()
    assert quarantine_df.select("change_id", "reject_reasons").collect() == [
        (3, "out_of_order:change_id")
    ]


def test_kpi_refresh_is_idempotent_and_writes_only_changed_partitions(
    spark, sample_dir, tmp_path
):
    warehouse = read_tables(spark, sample_dir, TABLES)
    fact_path = str(tmp_path / "fact")
    kpi_dir = tmp_path / "by_file"
    kpis = FileIncrementalKpis(spark, str(tmp_path), fact_path)
    late_arrival_filter = "record_created >= '2020-10-01' AND sales_key % 3 = 0"
    warehouse[FACT].filter(f"({late_arrival_filter}) IS NOT TRUE").write.parquet(
        fact_path
    )
    kpis.build(warehouse, datetime(2020, 10, 1))
    mtimes_before = get_data_file_mtimes(kpi_dir)
    kpis.refresh(warehouse)
    warehouse[FACT].filter(late_arrival_filter).write.parquet(fact_path, mode="append")
    for _ in range(2):
        kpis.build(warehouse, datetime(2020, 10, 1))
        kpis.refresh(warehouse)

    expected = expected_rows_from_sql(sample_dir, "refresh_sales_kpis")
    assert_same_rows(kpis.read(), expected)
    assert mtimes_before.items() <= get_data_file_mtimes(kpi_dir).items()
    written_partitions = {
        path.parts[-3:-1]
        for path in get_data_file_mtimes(kpi_dir).keys() - mtimes_before.keys()
    }
    assert written_partitions == {
        (f"year={row['year']}", f"month_name={row['month_name']}")
        for row in expected
        if row["new_rows"]
    }


def test_kpi_refresh_includes_backdated_loads_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    kpis = FileIncrementalKpis(spark, str(tmp_path), str(tmp_path / "fact"))

    def write_fact_batch(bucket, mode="append"):
        warehouse[FACT].filter(f"pmod(hash(sales_key), 3) = {bucket}").write.parquet(
            kpis.fact_path, mode=mode
        )

    write_fact_batch(0)
    kpis.build(warehouse, datetime(2030, 1, 1))
    write_fact_batch(1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(kpis.table, "accumulate", stop)
        kpis.refresh(warehouse)
    write_fact_batch(2)
    kpis.refresh(warehouse)
    assert_same_rows(kpis.read().drop("new_rows"), records(kpi_view(warehouse)))
    write_fact_batch(0, mode="overwrite")
    with pytest.raises(JobError, match="changed or removed"):
        kpis.refresh(warehouse)


def test_layouts_enable_partition_pruning_and_predicate_pushdown(
    spark, warehouse, tmp_path
):
    fact_df = warehouse[FACT]
    for _ in range(2):
        layout.write_layouts(fact_df, str(tmp_path))
    sales_by_predicate = {
        "date_key BETWEEN 20181220 AND 20190320 AND product_key = 1": (
            layout.sales_by_date(spark, str(tmp_path), 20181220, 20190320, 1)
        ),
        "segment_key = 2 AND country_key = 3": layout.sales_by_market(
            spark, str(tmp_path), 2, 3
        ),
    }
    for predicate, sales_df in sales_by_predicate.items():
        assert_same_rows(
            sales_df.select(*fact_df.columns), records(fact_df.filter(predicate))
        )
        assert not sales_df.isEmpty()
        assert "PartitionFilters: []" not in get_physical_plan(
            sales_df
        ) and "PushedFilters: []" not in get_physical_plan(sales_df)
