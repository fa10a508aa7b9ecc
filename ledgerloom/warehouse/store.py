"""Warehouse table storage and the write operations shared by the batch and streaming jobs.

All writes are idempotent: each one reads its progress from the tables, so it is safe to rerun
after a complete or interrupted run.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import prefilter_by_keys
from ledgerloom.operators.ordering import number_rows
from ledgerloom.operators.screening import (
    REJECT_REASONS_COLUMN,
    accepted,
    is_rejected,
    rejected,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import literal_table, scratch_scope, stage
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.warehouse.dimensions import new_members
from ledgerloom.warehouse.feed import (
    deduplicate_sales,
    validate_feed,
    with_dimension_keys,
    with_dimension_names,
)
from ledgerloom.warehouse.products import (
    CHANGE_TRACKING_COLUMNS,
    apply_product_changes,
    pending_changes,
    validate_changes,
)
from ledgerloom.warehouse.schema import (
    DIMENSION_KEYS,
    FACT,
    NATURAL_KEYS,
    TABLES,
    Tables,
)

# Metadata columns added to the declared schema to track which source records a table has loaded.
_PROVENANCE = {FACT: {"feed_id": "bigint"}, "dim_product": CHANGE_TRACKING_COLUMNS}


class WarehouseStore:
    """Manages the six warehouse tables and a quarantine table for each feed under one directory."""

    def __init__(self, spark: SparkSession, location: str):
        def make_table(
            base_dir: str, name: str, extra_cols: dict[str, str]
        ) -> StoredTable:
            schema = ", ".join([SCHEMAS[name], *map(" ".join, extra_cols.items())])
            return StoredTable(
                spark,
                f"{base_dir}/{name}",
                schema,
                keys=["product_key"] if name == "dim_product" else (),
            )

        self.spark = spark
        self.stored = {
            name: make_table(location, name, _PROVENANCE.get(name, {}))
            for name in TABLES
        }
        self.rejected_sales = make_table(
            f"{location}/quarantine", "sales_feed", {REJECT_REASONS_COLUMN: "string"}
        )
        self.rejected_changes = make_table(
            f"{location}/quarantine",
            "product_changes",
            {REJECT_REASONS_COLUMN: "string"},
        )
        self.accepted_changes = StoredTable(
            spark, f"{location}/accepted_changes", "change_id bigint"
        )

    def seed(self, tables: Tables) -> None:
        """Initialize the store with copies of the given tables, skipping any that already exist."""
        seed_tasks = (
            partial(self.stored[name].seed, _without_provenance(name, df))
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *seed_tasks)

    def table(self, name: str) -> DataFrame:
        """Read the current state of a table, without its provenance columns."""
        return self.stored[name].read().drop(*_PROVENANCE.get(name, ()))

    def read(self, names: Iterable[str] = TABLES) -> Tables:
        """Read the given tables, keyed by name, for audits, reports and publishing."""
        return {name: self.table(name) for name in names}

    def loaded_sales(self) -> DataFrame:
        """Return the sales loaded from feeds, with dimension keys replaced by names."""
        return with_dimension_names(
            self.stored[FACT].read().dropna(subset="feed_id"), self.read(DIMENSION_KEYS)
        )

    @scratch_scope()
    def extend(self, dimension: str, feed: DataFrame, load_time: datetime) -> DataFrame:
        """Insert the feed's new dates, products, segments or countries into `dimension` and return them."""
        members = new_members(dimension, self.table(dimension), feed, load_time)
        if members.isEmpty():
            return literal_table(self.spark, [], members.schema)
        return (
            self.stored[dimension]
            .add(_without_provenance(dimension, members))
            .select(*members.columns)
        )

    @scratch_scope()
    def load_sales(self, feed: DataFrame, load_time: datetime) -> None:
        """Append the feed's valid sales that are not loaded yet, and quarantine the invalid ones.

        New dimension members are written before the fact rows to preserve referential integrity.
        """
        fact = self.stored[FACT]
        max_key, (min_feed_id,) = run_concurrently(
            self.spark,
            partial(fact.highest, "sales_key"),
            feed.agg(F.min("feed_id")).first,
        )
        # Feed IDs increase monotonically, so this filter lets the scan skip files from earlier loads.
        loaded = fact.read().filter(F.col("feed_id") >= min_feed_id)
        pending = deduplicate_sales(feed).join(loaded, "feed_id", "left_anti")
        validated = validate_feed(pending, self.table("dim_discount_band"), load_time)
        # `number_rows` materializes the rows for all writes below. Rejected rows sort last so they consume no keys.
        validated = number_rows(
            validated, [is_rejected(), "feed_id"], "sales_key", start=(max_key or 0) + 1
        )
        sales = accepted(validated)
        run_concurrently(
            self.spark,
            partial(self.rejected_sales.add_new, rejected(validated), ["feed_id"]),
            *(partial(self.extend, name, sales, load_time) for name in NATURAL_KEYS),
        )
        fact.add(with_dimension_keys(sales, self.read(NATURAL_KEYS)))

    @scratch_scope()
    def edit_products(self, changes: DataFrame, skip_outdated: bool = False) -> None:
        """Upsert valid pending changes and quarantine the invalid and out-of-order ones.

        An interrupted batch must be rerun before the next one is processed.
        """
        table = self.stored["dim_product"]
        products = prefilter_by_keys(table.read(), changes, ["product_key"])
        validated = stage(
            validate_changes(changes, products, self.accepted_changes.read()), "changes"
        )
        self.accepted_changes.add_new(
            accepted(validated).select("change_id").distinct(), ["change_id"]
        )
        run_concurrently(
            self.spark,
            lambda: table.add(
                apply_product_changes(
                    products,
                    pending_changes(products, accepted(validated), skip_outdated),
                )
            ),
            lambda: self.rejected_changes.add_new(rejected(validated), ["change_id"]),
        )


def _without_provenance(name: str, df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_PROVENANCE.get(name, ()), F.lit(None)))
