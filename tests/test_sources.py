"""Tests for file I/O, stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgerloom.errors import InputError, JobError
from ledgerloom.sources import stored
from ledgerloom.sources.csv_files import read_text_csv, write_csv
from ledgerloom.sources.scratch import (
    literal_table,
    scratch_scope,
    shared_folder,
    stage,
)
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import read_parquet_batch
from tests.support import column, get_data_file_mtimes

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "precious.txt"):
        with pytest.raises(JobError, match="refusing"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_write_csv_does_not_overwrite_stored_table(spark, tmp_path):
    StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).seed(
        literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    with pytest.raises(JobError, match="refusing"):
        write_csv(spark.range(1), str(tmp_path))


def test_rejects_partially_written_input(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000.csv").write_text("a,b\n1,2\n")
    with pytest.raises(InputError, match="half written"):
        read_text_csv(spark, str(tmp_path))


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    previous_df = write_csv(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            str(tmp_path / "out"),
        )
    assert column(previous_df, "id", "id") == [0, 1, 2]


def test_rejects_batch_with_missing_columns(spark, tmp_path):
    spark.range(1).toDF("change_id").write.parquet(str(tmp_path / "changes"))
    with pytest.raises(InputError, match="product_key"):
        read_parquet_batch(spark, str(tmp_path / "changes"), "product_changes")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.seed(literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.add(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('lost'), 'b') AS key", "id AS value"
            )
        )
    assert table.read().collect() == [("a", 1)]
    table.add(literal_table(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    assert len(table.unused_folders()) == 1


def test_accumulate_is_idempotent_per_commit(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], partition_by=["key"]
    )
    table.accumulate(
        literal_table(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA), 0
    )
    for _ in range(2):
        table.accumulate(
            literal_table(spark, [("a", 5), ("c", 5), (None, 5)], KEY_VALUE_SCHEMA), 1
        )
    assert dict(table.read().collect()) == {"a": 6, "b": 1, "c": 5, None: 6}
    assert dict(table.read(before=1).collect()) == {"a": 1, "b": 1, None: 1}


@pytest.mark.parametrize(
    "batches", [([], [("a", 1)], [("a", 2)]), ([("a", 3)], [], [])]
)
def test_partitioned_table_handles_empty_commits(spark, tmp_path, batches):
    table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], partition_by=["key"]
    )
    for commit_id, rows in enumerate(batches):
        table.accumulate(literal_table(spark, rows, KEY_VALUE_SCHEMA), commit_id)
    assert table.read().collect() == [("a", 3)]


def test_compaction_preserves_rows_and_existing_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMMITS_BETWEEN_COMPACTIONS", 2)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    for commit_id in (0, 1, 2, 2):
        table.accumulate(
            literal_table(spark, [("a", 1), (str(commit_id), 1)], KEY_VALUE_SCHEMA),
            commit_id,
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    mtimes_before = get_data_file_mtimes(tmp_path)
    table.accumulate(literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA), 3)
    assert dict(table.read().collect()) == {"a": 4, "0": 1, "1": 1, "2": 1}
    assert len(table.unused_folders()) == 3
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()


def get_active_data_dirs(table):
    return {Path(file).parent for file in table.read().inputFiles()}


def test_compaction_limits_active_commits_and_preserves_incremental_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMMITS_BETWEEN_COMPACTIONS", 3)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for commit_id in sorted([*range(32), 9, 27]):
        assert table.add(
            literal_table(spark, [("a", commit_id)], KEY_VALUE_SCHEMA), commit_id
        ).collect() == [("a", commit_id)]
        assert len(get_active_data_dirs(table)) <= 7
    # Simulate retention cleanup of the directories the table no longer needs.
    for unused_dir in table.unused_folders():
        Path(urlparse(unused_dir).path, "_SUCCESS").unlink()
    assert column(table.read(), "value", "value") == list(range(32))
    assert column(table.added(after=4, through=29), "value", "value") == list(
        range(5, 30)
    )


def test_small_updates_are_compacted_without_rewriting_large_keyed_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMMITS_BETWEEN_COMPACTIONS", 2)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    table.seed(spark.range(20_000).selectExpr("string(id) AS key", "id AS value"))
    seed_dirs = get_active_data_dirs(table)
    for commit_id in range(1, 6):
        table.accumulate(literal_table(spark, [("7", 1)], KEY_VALUE_SCHEMA), commit_id)
    assert (
        table.read().filter("key = '7'").collect() == [("7", 12)]
        and table.read().count() == 20_000
    )
    assert (
        seed_dirs < get_active_data_dirs(table)
        and len(get_active_data_dirs(table)) == 3
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3), "outside")
    with scratch_scope():
        scoped_file = Path(
            urlparse(stage(spark.range(3), "inside").inputFiles()[0]).path
        )
        assert scoped_file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
