"""Test helpers for comparing DataFrames, running SQL on DuckDB, and simulating job interruptions."""

import io
import json
import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import zstandard

from ledgerloom.crosscheck import build_sql
from ledgerloom.sources.tables import SCHEMAS, table_path


def run_duckdb_query(data_dir, sql):
    """Run SQL on DuckDB against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.read_parquet(path).create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def expected_rows_from_sql(data_dir, name):
    """Return the expected rows for the named query by running its reference SQL."""
    return run_duckdb_query(data_dir, build_sql(name))


def records(df):
    return df.toArrow().to_pylist()


def column(df, name, order):
    return [row[name] for row in records(df.orderBy(order))]


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that `df` has the expected columns and rows, ignoring row order and float rounding error."""

    def sort_key(row):
        exact_key = [
            (value is None, value)
            for name, value in row.items()
            if name not in float_columns
        ]
        return exact_key, [(row[name] is None, row[name]) for name in float_columns]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-7)
        return left == right

    float_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    actual = records(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


def submit_test_jobs(request, job_fn):
    """Submit `job_fn(**params)` to a thread pool for each selected test that uses the calling module-scoped fixture.

    Jobs run concurrently because small tables leave most cores idle. Yields the futures keyed by test name.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {test.name: pool.submit(job_fn, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def get_data_file_mtimes(data_dir):
    """Return the modification time of each current data file under `data_dir`, keyed by path."""
    files = (
        path
        for path in data_dir.rglob("part-*")
        if "_replaced" not in path.relative_to(data_dir).parts
    )
    return {path: path.stat().st_mtime_ns for path in files}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_codegen_method_sizes(df):
    """Return the bytecode size of the largest method in each whole-stage codegen stage.

    Stages above the session's current `hugeMethodLimit` are excluded, as Spark runs them without whole-stage codegen.
    """
    spark = df.sparkSession
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    sizes = (
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )
    return [
        size
        for size in sizes
        if size <= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    ]


def _read_event_log(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.zstd.inprogress")
    with log_path.open("rb") as file:
        yield from io.BufferedReader(
            zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True)
        )


def get_executed_operators(spark):
    """Return the operator names from every plan in the session's event log, including staging and write jobs."""
    return {
        name.decode()
        for event in _read_event_log(spark)
        for name in re.findall(rb'"nodeName":"(\w+)', event)
    }


def track_shuffle_bytes(spark):
    """Track shuffle bytes written per action in a `with` block. The yielded list is populated on exit."""
    return _track_metric_by_action(spark, "internal.metrics.shuffle.write.bytesWritten")


def track_output_rows(spark):
    """Track total output rows of all operators per action in a `with` block. The yielded list is populated on exit."""
    return _track_metric_by_action(spark, "number of output rows")


def track_input_rows(spark):
    """Track rows read from files per action in a `with` block. The yielded list is populated on exit."""
    return _track_metric_by_action(spark, "internal.metrics.input.recordsRead")


def track_cpu_nanoseconds(spark):
    """Track executor CPU time per action in a `with` block. The yielded list is populated on exit."""
    return _track_metric_by_action(spark, "internal.metrics.executorCpuTime")


@contextmanager
def _track_metric_by_action(spark, name):
    job_tag, metric_values = uuid4().hex, []
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield metric_values
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    execution_id_by_stage = {}
    totals_by_execution = Counter()
    for line in _read_event_log(spark):
        if (
            line.startswith(b'{"Event":"SparkListenerJobStart"')
            and job_tag.encode() in line
        ):
            job = json.loads(line)
            execution_id_by_stage |= dict.fromkeys(
                job["Stage IDs"], job["Properties"].get("spark.sql.execution.id")
            )
        elif execution_id_by_stage and line.startswith(
            b'{"Event":"SparkListenerStageCompleted"'
        ):
            stage = json.loads(line)["Stage Info"]
            for metric in stage["Accumulables"]:
                if (
                    metric["Name"] == name
                    and stage["Stage ID"] in execution_id_by_stage
                ):
                    totals_by_execution[
                        execution_id_by_stage[stage["Stage ID"]]
                    ] += int(metric["Value"])
    metric_values.extend(totals_by_execution.values())


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stopped
