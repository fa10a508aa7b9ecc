"""Path utilities for any Hadoop-compatible file system, and writers for job outputs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import InputError, JobError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required for catalog locations."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `InputError` if the path does not exist or contains an incomplete Spark write."""
    if not glob(spark, path):
        raise InputError(f"input not found: {path}")
    if glob(spark, f"{path}/_temporary") and not is_complete(spark, path):
        raise InputError(f"input is only half written: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return bool(glob(spark, f"{folder}/_SUCCESS"))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at a path without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    file_count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a job's progress marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._path = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._path):
            raise JobError(f"{path} already exists")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path, True)


@contextmanager
def replacing(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Yield an empty output path whose contents are available at `folder` once the context exits.

    Any previous output stays readable until then and is archived in a sibling `_replaced` directory.
    Nothing is deleted. Raises `JobError` if `folder` contains anything other than Spark output.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, folder))
    names = (
        [status.getPath().getName() for status in file_system.listStatus(hadoop_path)]
        if file_system.exists(hadoop_path)
        else []
    )
    if not names:
        yield folder
        return
    for name in names:
        if not name.startswith(
            ("part-", ".part-", "_", "._", *(f"{column}=" for column in partition_by))
        ):
            raise JobError(
                f"refusing to replace {folder}: {name} is not the output of an earlier run"
            )
    backup_dir = f"{hadoop_path.getParent().toString()}/_replaced/{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    staging_dir = f"{backup_dir}-draft"
    yield staging_dir
    for source, target in ((folder, backup_dir), (staging_dir, folder)):
        if not file_system.rename(
            _resolve_hadoop_path(spark, source)[1],
            _resolve_hadoop_path(spark, target)[1],
        ):
            raise JobError(f"could not move {source} to {target}")


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet, replacing any previous output, and read it back."""
    with replacing(rows.sparkSession, folder, partition_by) as path:
        rows.write.partitionBy(*partition_by).parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
