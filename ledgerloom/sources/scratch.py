"""Intermediate tables staged on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.errors import JobError
from ledgerloom.sources.files import OwnedFolder, write_parquet

# Staged tables are partitioned by this column when present, so that reads of one section benefit from partition pruning.
SECTION_COLUMN = "_staged_section"

_staged_in_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise JobError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/ledgerloom-{spark.sparkContext.applicationId}/{label}-{uuid4().hex}"


def persist_as_table(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new directory that is exempt from scope cleanup, and read it back."""
    return write_parquet(df, new_folder(df.sparkSession, label))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged within a `with` block or decorated function when it exits.

    Tables staged outside any scope are retained, because a lazily evaluated DataFrame may still read them.
    """
    scratch_dirs: list[OwnedFolder] = []
    token = _staged_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, to be deleted when the current scope, if any, exits."""
    path = new_folder(spark, label)
    if (scratch_dirs := _staged_in_scope.get()) is not None:
        scratch_dirs.append(OwnedFolder(spark, path))
    return path


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, giving later queries column pruning and size statistics."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    partition_column = SECTION_COLUMN if SECTION_COLUMN in df.columns else None
    df.write.parquet(
        path, mode="append", partitionBy=partition_column, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
