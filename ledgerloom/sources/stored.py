"""Incrementally written Parquet tables with atomic commits, so that an interrupted job cannot corrupt them.

Each write is a regular Spark write to a new numbered directory, a *commit*, which becomes visible only once
Spark writes its `_SUCCESS` marker. Commits are immutable, so readers keep a consistent snapshot and
a retry sees the table unchanged. Concurrent writers are not supported.

Consecutive commits are merged using tiered compaction, so the number of directories to read
grows only logarithmically with the number of writes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.errors import JobError
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.joins import join_null_safe, prefilter_by_keys
from ledgerloom.operators.sizing import fits_broadcast
from ledgerloom.sources.files import glob, is_complete, size_in_bytes
from ledgerloom.sources.scratch import literal_table, stage

COMMITS_BETWEEN_COMPACTIONS = 16
# In a compacted commit, this column holds each row's original commit number.
_ORIGIN_COLUMN = "_origin"


class _Commit(NamedTuple):
    """A directory holding the rows added by commits `first` through `number`. For a full snapshot, `first` is -1."""

    number: int
    first: int
    folder: str

    @classmethod
    def at(cls, folder: str) -> "_Commit":
        number, kind, _ = folder.rpartition("=")[2].split("_")
        return cls(
            int(number),
            int({"whole": -1, "part": number}.get(kind) or kind.removeprefix("from")),
            folder,
        )

    @property
    def tier(self) -> int:
        """The compaction tier, derived from the number of commits covered."""
        commit_count = self.number - self.first + 1
        return next(
            tier
            for tier in count()
            if commit_count < COMMITS_BETWEEN_COMPACTIONS ** (tier + 1)
        )


@dataclass
class StoredTable:
    """A table at `path`. Without `keys`, commits are appends; with `keys`, they are upserts that keep one row per key.

    The most recently written row is kept, unless `precedence` defines a different ordering within each key.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    precedence: Sequence[Column | str] = ()
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if the table has never been written."""
        return next((commit.number for commit in self._newest_first()), None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit `before`."""
        live_commits = self._live(before)
        if not live_commits:
            return literal_table(self.spark, [], self.schema)
        paths = [commit.folder for commit in live_commits]
        return (
            self._merge(paths)
            if self.keys and len(live_commits) > 1
            else self._scan(paths)
        ).select(*self.schema.names)

    def matching(
        self, rows: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match `rows` on `join_keys`, using a null-safe semi join."""
        return join_null_safe(
            self._read_near(rows, join_keys, before),
            rows.select(*join_keys),
            join_keys,
            "left_semi",
        )

    def added(self, after: int, through: int) -> DataFrame:
        """Return the rows added in the commit range (`after`, `through`], for incremental consumers."""
        paths, next_number = [], through
        for commit in self._newest_first(whole=False):
            if after < next_number and commit.first <= next_number <= commit.number:
                paths = [*paths, commit.folder]
                next_number = commit.first - 1
        if next_number > after:
            raise JobError(
                f"{self.path} was rewritten after commit {after}, so it cannot be followed from there"
            )
        return (
            self._scan(paths)
            .filter(F.col(_ORIGIN_COLUMN).between(after + 1, through))
            .select(*self.schema.names)
        )

    def highest(self, column: str) -> Any:
        """Return the maximum of a column that increases monotonically across commits, without scanning old commits."""
        maxima = (
            self._scan([commit.folder]).agg(F.max(column)).first()[0]
            for commit in reversed(self._live())
        )
        return next((value for value in maxima if value is not None), None)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows if the table has no commits yet."""
        if self.last_commit() is None:
            self.replace(rows)

    def add(self, rows: DataFrame, commit: int | None = None) -> DataFrame:
        """Append rows, or upsert them if the table has keys, and return the committed rows.

        The write is skipped if the commit number has already completed, which makes replays idempotent.
        """
        committed_df = self._write(rows, commit, "part")
        self._merge_recent_commits()
        return committed_df

    def add_new(
        self, rows: DataFrame, key_columns: Sequence[str], commit: int | None = None
    ) -> DataFrame:
        """Append the rows whose key is not in the table yet and return the committed rows.

        `rows` must be unique on `key_columns`. The first key column prefilters stored rows, so it should be selective.
        """
        if self._live(commit):
            rows = stage(rows, "candidates")
            existing_keys_df = self._read_near(rows, key_columns, commit).select(
                *key_columns
            )
            rows = join_null_safe(
                rows,
                prefilter_by_keys(existing_keys_df, rows, key_columns[:1]),
                key_columns,
                "left_anti",
            )
        return self.add(rows, commit)

    def accumulate(
        self, increments_df: DataFrame, commit: int, maxima: Sequence[str] = ()
    ) -> None:
        """Add increments to the stored totals for each key. Columns in `maxima` are aggregated with max instead.

        Only keys present in `increments_df` are written.
        """
        if self._live(commit):
            increments_df = stage(increments_df, "increments")
            measures = [name for name in self.schema.names if name not in self.keys]
            increments_df = (
                self.matching(increments_df, self.keys, commit)
                .unionByName(increments_df)
                .groupBy(*self.keys)
                .agg(
                    *(
                        (F.max if name in maxima else F.sum)(name).alias(name)
                        for name in measures
                    )
                )
            )
        self.add(increments_df, commit)

    def replace(self, rows: DataFrame, commit: int | None = None) -> DataFrame:
        """Write a full snapshot. The previous version stays current until the write completes."""
        return self._write(rows, commit, "whole")

    def compact(self) -> None:
        """Compact all live commits into one snapshot. Keyed tables do this automatically once enough has changed."""
        if len(live_commits := self._live()) > 1:
            self.replace(self.read(), live_commits[-1].number)

    def unused_folders(self) -> list[str]:
        """List superseded and aborted commit directories, which are safe to vacuum while no job is using the table."""
        retained_paths = {
            commit.folder
            for commit in self._live() + self._live(before=self.last_commit())
        }
        return [
            folder
            for folder in glob(self.spark, f"{self.path}/commit=*")
            if folder not in retained_paths
        ]

    def _newest_first(
        self, before: int | None = None, whole: bool = True
    ) -> Iterator[_Commit]:
        """Yield completed commits, newest first. Those covered by a later or wider commit are skipped without extra I/O."""
        commits = map(_Commit.at, glob(self.spark, f"{self.path}/commit=*"))
        for commit in sorted(
            commits, key=lambda commit: (-commit.number, commit.first)
        ):
            is_eligible = (before is None or commit.number < before) and (
                whole or commit.first >= 0
            )
            if is_eligible and is_complete(self.spark, commit.folder):
                yield commit
                before = commit.first

    def _live(self, before: int | None = None) -> list[_Commit]:
        return sorted(self._newest_first(before))

    def _read_near(
        self, rows: DataFrame, join_keys: Sequence[str], before: int | None
    ) -> DataFrame:
        """Read the table, pruning partitions that cannot match `rows` on `join_keys`."""
        stored_df = self.read(before)
        partition_keys = [name for name in self.partition_by if name in join_keys]
        if partition_keys and self._live(before):
            for name, values in zip(
                partition_keys,
                rows.agg(*map(F.collect_set, partition_keys)).first(),
                strict=True,
            ):
                stored_df = stored_df.filter(F.col(name).isin(values) | F.isnull(name))
        return stored_df

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read rows with their original commit number. `commit` is declared because empty commits may have no files."""
        schema = (
            StructType(list(self.schema))
            .add(_ORIGIN_COLUMN, "long")
            .add("commit", "string")
        )
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        origin_commit = F.coalesce(
            _ORIGIN_COLUMN, F.substring_index("commit", "_", 1).cast("long")
        )
        return df.select(*self.schema.names, origin_commit.alias(_ORIGIN_COLUMN))

    def _merge(self, paths: Sequence[str]) -> DataFrame:
        """Deduplicate by key across commits. If the changed keys can be broadcast, unchanged rows are not shuffled."""
        order_by = [*self.precedence, F.desc(_ORIGIN_COLUMN)]
        base_df = self._scan(paths[:1])
        changes_df = self._scan(paths[1:])
        changed_keys_df = changes_df.select(*self.keys)
        if not fits_broadcast(changed_keys_df):
            return keep_first(base_df.union(changes_df), self.keys, order_by)
        if self.precedence:
            changes_df = changes_df.union(
                join_null_safe(
                    base_df, F.broadcast(changed_keys_df), self.keys, "left_semi"
                )
            )
        unchanged_df = join_null_safe(
            base_df, F.broadcast(changed_keys_df), self.keys, "left_anti"
        )
        return unchanged_df.union(keep_first(changes_df, self.keys, order_by))

    def _write(self, rows: DataFrame, number: int | None, kind: str) -> DataFrame:
        if number is None:
            number = (
                0 if (last_number := self.last_commit()) is None else last_number + 1
            )
        prefix = f"{self.path}/commit={number:018d}_{kind}_"
        folder = next(
            (
                marker.removesuffix("/_SUCCESS")
                for marker in glob(self.spark, f"{prefix}*/_SUCCESS")
            ),
            None,
        )
        if folder is None:
            folder = prefix + uuid4().hex[:8]
            cast_exprs = [
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
            rows = rows.selectExpr(*cast_exprs, *({_ORIGIN_COLUMN} & set(rows.columns)))
            if self.partition_by:
                rows = rows.hint("rebalance", *self.partition_by)
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.partitionBy(*self.partition_by).parquet(folder)
        return self._scan([folder]).select(*self.schema.names)

    def _merge_recent_commits(self) -> None:
        """Compact the latest commits while they form a full batch at or below the newest commit's tier.

        A keyed table is fully rewritten instead once its changes reach half the base size, which amortizes the cost.
        """
        while True:
            base_commit, *delta_commits = self._live()
            batch = delta_commits[-COMMITS_BETWEEN_COMPACTIONS:]
            if (
                len(batch) < COMMITS_BETWEEN_COMPACTIONS
                or batch[0].tier > batch[-1].tier
            ):
                return
            delta_bytes = (
                sum(
                    size_in_bytes(self.spark, commit.folder) for commit in delta_commits
                )
                if self.keys
                else None
            )
            if self.keys and 2 * delta_bytes >= size_in_bytes(
                self.spark, base_commit.folder
            ):
                return self.compact()
            merged_df = self._scan([commit.folder for commit in batch])
            if self.keys:
                merged_df = keep_first(
                    merged_df, self.keys, [*self.precedence, F.desc(_ORIGIN_COLUMN)]
                )
            self._write(merged_df, batch[-1].number, f"from{batch[0].first}")
