"""Tests for the CSV reader: records are read exactly once and in order, regardless of split boundaries."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.errors import InputError
from ledgerloom.operators.sizing import ensure_parallelism
from ledgerloom.sources import csv_records
from ledgerloom.sources.csv_files import (
    FAULTY_RECORD,
    RECORD_FAULT,
    read_text_csv,
    write_csv,
)
from ledgerloom.sources.scratch import literal_table, stage
from tests.made_up import EDGE_CASE_TEXTS
from tests.support import track_input_rows

NO_ERROR = (None, None)


@pytest.fixture
def with_splits_of(spark, monkeypatch):
    """Return a factory for sessions that read CSV files with a given split size. Staged tables use the default."""

    def create_session(split_bytes):
        def stage_with_split_size(df, label):
            session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
            staged_df = stage(df, label)
            session.conf.unset("spark.sql.files.maxPartitionBytes")
            return staged_df

        session = spark.newSession()
        monkeypatch.setattr(csv_records, "stage", stage_with_split_size)
        return session

    return create_session


def read(spark, path):
    return [
        tuple(row)
        for row in read_text_csv(spark, str(path), number_as="n").orderBy("n").collect()
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (text, index / 7 * 10**index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, None, '"', "\0", "x" * 20_000])
    ]
    df = literal_table(spark, rows, "first string, amount double, last string")
    assert (
        sorted(
            write_csv(df, str(tmp_path / "out")).collect(), key=lambda row: row.amount
        )
        == rows
    )
    text_rows = sorted(read(spark, tmp_path / "out"), key=lambda row: float(row[1]))
    assert [(row[0], float(row[1]), row[2]) for row in text_rows] == rows


def test_pads_missing_fields_and_preserves_records_with_extra_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        'a,b\r\n1,"x,""y"""\n\r\n"2,2"\r\n\n3,,z\r\n5",\n4,""'.encode("utf-8-sig")
    )
    assert read_text_csv(spark, str(tmp_path)).columns == [
        "a",
        "b",
        RECORD_FAULT,
        FAULTY_RECORD,
    ]
    assert read(spark, tmp_path) == [
        ("1", 'x,"y"', 1, *NO_ERROR),
        ("2,2", None, 2, *NO_ERROR),
        ("3", None, 3, "surplus_fields", "3,,z"),
        ('5"', None, 4, *NO_ERROR),
        ("4", "", 5, *NO_ERROR),
    ]


def test_handles_split_boundary_at_any_byte(with_splits_of, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'\na,b\r\n"x\n\n",""",\r\n"\n",","\n"\n')
    assert read(with_splits_of(1), tmp_path) == [
        ("x\n\n", '",\r\n', 1, *NO_ERROR),
        (",", "\n", 2, *NO_ERROR),
    ]


def test_reads_multiline_records_in_order_across_tasks(with_splits_of, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\"]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(3))
        for _ in range(2000)
    ]
    for file_name, file_rows in {
        "a.csv": rows[:5],
        "b.csv": rows[5:1900],
        "c.csv": [],
        "d.csv": rows[1900:],
    }.items():
        text = "x,y,z\n"
        for row in file_rows:
            csv.writer(buffer := io.StringIO()).writerow(row)
            text += buffer.getvalue().removesuffix("\r\n") + rng.choice(
                ["\n", "\r\n", "\n\n"]
            )
        (tmp_path / file_name).write_bytes(text.encode())
    session = with_splits_of(1500)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert read(session, tmp_path) == [
        (*row, row_num, *NO_ERROR) for row_num, row in enumerate(rows, 1)
    ]
    assert len(read_text_csv(session, str(tmp_path / "b.csv")).inputFiles()) > 10


@pytest.mark.parametrize(
    ("usual", "rare"), [("x", "y"), ("x,y", "x\n\ny")], ids=["unquoted", "quoted"]
)
def test_scans_staged_lines_once(with_splits_of, tmp_path, usual, rare):
    rows = [
        (str(index // 2), None if index % 7 == 0 else usual if index % 200 else rare)
        for index in range(4000)
    ]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), (), *rows])
    session = with_splits_of(5000)
    with track_input_rows(session) as input_row_counts:
        actual = read_text_csv(session, str(tmp_path), number_as="n").collect()
    assert sorted(actual, key=lambda row: row.n) == [
        (*row, row_num, *NO_ERROR) for row_num, row in enumerate(rows, 1)
    ]
    assert 2 * len(rows) < sum(input_row_counts) < 2.2 * len(rows)


@pytest.mark.parametrize("split_size", [7, 10**6])
def test_reports_unclosed_quotes_without_data_loss(
    with_splits_of, tmp_path, split_size
):
    (tmp_path / "1.csv").write_text(
        'a,b\n1,"open\n2,y\n3,"z"\n4,fine\n5,"open again\n6,w\n'
    )
    (tmp_path / "2.csv").write_text("a,b\n7,fine\n")
    actual = read(with_splits_of(split_size), tmp_path)
    assert sorted((row[0], *row[3:]) for row in actual) == [
        ("1", "unclosed_quote", '1,"open\n2,y\n3,"z"'),
        ("4", *NO_ERROR),
        ("5", "unclosed_quote", '5,"open again'),
        ("6", "unclosed_quote", "6,w"),
        ("7", *NO_ERROR),
    ]


def test_raises_when_open_quote_exceeds_max_record_size(
    with_splits_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 200)
    (tmp_path / "in.csv").write_text('a\nfine\n"open\n' + "more\n" * 200 + '"\n')
    with pytest.raises(InputError, match="record 2 has a quote that is still open"):
        read(with_splits_of(100), tmp_path)


def test_handles_quoted_empty_and_duplicate_header_names(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes('"a",,A,text\n1,2,3,4\n'.encode("utf-8-sig"))
    assert read_text_csv(spark, str(tmp_path)).select(
        "text", "A_c2", "_c1", "a"
    ).collect() == [("4", "3", "2", "1")]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(InputError, match="header does not conform"):
        read(spark, tmp_path)


def test_repartitions_large_unsplittable_file(spark, tmp_path):
    path = tmp_path / "in.csv.gz"
    path.write_bytes(
        gzip.compress(b"a\n" + (b"x" * 999 + b"\n") * 40_000, compresslevel=0)
    )
    df = ensure_parallelism(
        spark.read.text(str(path)).withColumn("id", F.monotonically_increasing_id()),
        "id",
    )
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert read_text_csv(spark, str(path)).count() == 40_000
