"""SCD Type 1 updates to the product dimension.

Keys and creation times are preserved, and `modified_date` is updated only when a value changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join, prefilter_by_keys
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.operators.screening import with_reasons
from ledgerloom.warehouse.schema import NATURAL_KEYS, value_violations

EDITABLE_COLUMNS = NATURAL_KEYS["dim_product"]
# Stored on each product row so that a change and its tracking metadata are committed in a single write.
CHANGE_TRACKING_COLUMNS = {
    "last_change_id": "bigint",
    "last_changed_at": "timestamp_ntz",
}


def validate_changes(
    changes: DataFrame, products: DataFrame, previously_accepted: DataFrame
) -> DataFrame:
    """Deduplicate changes and add reject reasons to the invalid ones.

    A change that first arrives after one with a higher ID was applied to the same product can no
    longer be applied in sequence, so it is rejected as out of order.
    """
    accepted_ids = previously_accepted.select(
        "change_id", F.lit(True).alias("is_known")
    )
    enriched = changes.distinct().join(
        prefilter_by_keys(accepted_ids, changes, ["change_id"]), "change_id", "left"
    )
    enriched = lookup_join(
        enriched,
        products.select("product_key", "last_change_id").dropna(),
        ["product_key"],
    )
    is_out_of_order = F.isnull("is_known") & (
        F.col("change_id") < F.col("last_change_id")
    )
    violations = value_violations(("product_key", "product_name"), EDITABLE_COLUMNS) | {
        "out_of_order:change_id": is_out_of_order
    }
    return with_reasons(enriched, violations).drop("is_known", "last_change_id")


def pending_changes(
    products: DataFrame, changes: DataFrame, skip_outdated: bool = False
) -> DataFrame:
    """Return the changes that arrived after the last one applied to their product.

    With `skip_outdated`, also drop changes that arrived after one with a later `changed_at`.
    """
    last_applied = products.select("product_key", *CHANGE_TRACKING_COLUMNS).dropna()
    pending = lookup_join(changes, last_applied, ["product_key"]).filter(
        F.isnull("last_change_id") | (F.col("change_id") > F.col("last_change_id"))
    )
    if skip_outdated:
        pending = aggregate_preceding(
            pending,
            ["product_key"],
            ["change_id"],
            maxima={"latest": F.col("changed_at")},
        )
        pending = pending.filter(
            F.col("changed_at") == F.greatest("changed_at", "latest", "last_changed_at")
        )
    return pending.select(*changes.columns)


def apply_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes in event-time order and return the row to upsert for each affected product.

    An unknown key inserts a product. Changing a value and later reverting it counts as two modifications.
    """
    change = F.struct(
        "changed_at", "change_id", F.struct(*EDITABLE_COLUMNS).alias("values")
    )
    is_modified = F.col("previous.values") != change["values"]
    change_summary = (
        aggregate_preceding(
            changes,
            ["product_key"],
            ["changed_at", "change_id"],
            maxima={"previous": change},
        )
        .groupBy("product_key")
        .agg(
            F.min(change).alias("first"),
            F.max(change).alias("last"),
            F.max(F.when(is_modified, F.col("changed_at"))).alias("last_real_change"),
            F.max("change_id").alias("last_change_id"),
        )
    )
    existing = products.select(
        "product_key",
        F.struct(*EDITABLE_COLUMNS).alias("stored"),
        "created_date",
        "modified_date",
    )
    first_changed_at = F.col("first.changed_at")
    first_modified_at = F.when(
        ~F.col("first.values").eqNullSafe(F.col("stored")), first_changed_at
    )
    return change_summary.join(existing, "product_key", "left").select(
        "product_key",
        "last.values.*",
        F.when(F.isnull("stored"), first_changed_at)
        .otherwise(F.col("created_date"))
        .alias("created_date"),
        F.coalesce("last_real_change", first_modified_at, "modified_date").alias(
            "modified_date"
        ),
        "last_change_id",
        F.col("last.changed_at").alias("last_changed_at"),
    )
