"""Materialized sales KPI views, refreshed incrementally from newly loaded fact rows.

Each view uses its source offset as its commit number. The totals and the offset are therefore written
atomically, which prevents double counting. Rows stay grouped under the dimension member names they had
when aggregated; after renaming members, rebuild the view in a new directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import JobError
from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.scratch import literal_table, scratch_scope, stage
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.warehouse.kpis import (
    TOTALS,
    VIEW_DIMENSIONS,
    VIEW_GRAIN,
    kpi_columns,
    sales_totals,
)
from ledgerloom.warehouse.schema import FACT, Tables
from ledgerloom.warehouse.store import WarehouseStore

_FILE_KEYS = ["path", "length"]
_GROUP_KEY_SCHEMA = "year int, month_name string, segment_name string, country_name string, product_name string"
_SCHEMA = ", ".join(
    [_GROUP_KEY_SCHEMA, *(f"{name} {MONEY_TYPE}" for name in TOTALS), "new_rows bigint"]
)


class _StoredKpis:
    """Materialized KPI totals, partitioned by month. Ratios are computed at read time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, _SCHEMA, keys=VIEW_GRAIN, partition_by=["year", "month_name"]
        )

    def read(self) -> DataFrame:
        """Return the KPI view. `new_rows` counts the rows merged into each group since the initial build."""
        return self.table.read().select(*VIEW_GRAIN, *kpi_columns(), "new_rows")

    @scratch_scope()
    def _count(self, sales_df: DataFrame, dimensions: Tables, commit: int) -> None:
        """Aggregate sales into the stored totals, regardless of month. Only affected groups are written."""
        is_new = F.lit(int(self.table.last_commit() is not None))
        totals_df = sales_totals(
            {**dimensions, FACT: sales_df}, VIEW_GRAIN, {"new_rows": is_new}
        )
        self.table.accumulate(totals_df, commit)


class FileIncrementalKpis(_StoredKpis):
    """Incremental KPIs for an append-only Parquet fact table. New data is detected by file, not by timestamp.

    Each merge records its input files first, under the commit number that its totals will use.
    """

    def __init__(self, spark: SparkSession, location: str, fact_path: str):
        super().__init__(spark, f"{location}/by_file")
        self.spark, self.fact_path = spark, fact_path
        self.files = StoredTable(
            spark,
            f"{location}/files",
            "path string, length bigint, cutoff timestamp_ntz",
        )

    def build(self, dimensions: Tables, cutoff: datetime) -> None:
        """Build the view from rows whose `record_created` is before `cutoff` or null, unless it already exists."""
        if self.table.last_commit() is None:
            files_df = self.files.add(
                self._listing().withColumn("cutoff", timestamp_ntz_literal(cutoff)),
                commit=0,
            )
            self._count(self._rows(files_df, since_cutoff=False), dimensions, 0)

    @scratch_scope()
    def refresh(self, dimensions: Tables) -> None:
        """Merge all unprocessed rows, regardless of their creation timestamps."""
        if (processed_commit := self.table.last_commit()) is None:
            raise JobError(f"{self.table.path} has not been built yet")
        listing_df = stage(self._listing(), "files")
        manifest_df = self.files.read()
        if changed_file := manifest_df.join(
            listing_df, _FILE_KEYS, "left_anti"
        ).first():
            raise JobError(
                f"{changed_file.path} was changed or removed after it was counted; build a new copy"
            )
        new_files_df = listing_df.join(manifest_df, _FILE_KEYS, "left_anti").withColumn(
            "cutoff", F.lit(None)
        )
        if self.files.last_commit() == 0 or not new_files_df.isEmpty():
            self.files.add(new_files_df)
        for commit in range(processed_commit + 1, self.files.last_commit() + 1):
            # The first merge also rereads the initial build's files for rows at or after the cutoff.
            files_df = self.files.added(
                after=commit - 1 if commit > 1 else -1, through=commit
            )
            self._count(self._rows(files_df, since_cutoff=True), dimensions, commit)

    def _listing(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .load(self.fact_path)
            .select(*_FILE_KEYS)
        )

    def _rows(self, files_df: DataFrame, since_cutoff: bool) -> DataFrame:
        """Read the fact rows either since or before each file's cutoff. If the cutoff is null, all rows are new."""
        dfs = [literal_table(self.spark, [], SCHEMAS[FACT])]
        # The Parquet reader needs the file paths on the driver.
        for cutoff, paths in (
            files_df.groupBy("cutoff").agg(F.collect_list("path")).collect()
        ):
            is_new = (
                F.lit(True)
                if cutoff is None
                else (
                    F.col("record_created") >= timestamp_ntz_literal(cutoff)
                ).eqNullSafe(True)
            )
            fact_df = self.spark.read.schema(SCHEMAS[FACT]).parquet(*paths)
            dfs.append(fact_df.filter(is_new if since_cutoff else ~is_new))
        return union_all(dfs)


class CommitIncrementalKpis(_StoredKpis):
    """Incremental KPIs for a `WarehouseStore`. New data is detected by commit, so late-arriving rows are included."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, f"{location}/by_commit")

    def refresh(self, store: WarehouseStore) -> None:
        """Merge the rows loaded since the last refresh. The first refresh processes all rows."""
        fact_table = store.stored[FACT]
        processed_commit = self.table.last_commit()
        if (latest_commit := fact_table.last_commit()) != processed_commit:
            new_df = (
                fact_table.read(before=latest_commit + 1)
                if processed_commit is None
                else fact_table.added(after=processed_commit, through=latest_commit)
            )
            self._count(new_df, store.read(VIEW_DIMENSIONS), latest_commit)
