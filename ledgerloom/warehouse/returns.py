"""Match returns to the sales they reverse. The fact table does not record this link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.sources.scratch import stage

# A return has the same product, segment and country as its sale, with units and net sales negated.
_MATCH_KEYS = ("product_key", "segment_key", "country_key", "units", "amount")


def match_returns(fact: DataFrame) -> DataFrame:
    """Match returns to sales in FIFO order, producing one row per return. Reloaded rows are deduplicated.

    Each return is paired with the oldest unmatched sale with the same match keys, dated on or before the return.
    If there is none, `matched` is false; later sales are never used. Null dates sort first. Candidate pairs
    are never enumerated, regardless of how many rows share the same match keys.
    """
    is_return = F.col("units_sold") < 0
    transactions = fact.filter(F.col("units_sold") != 0).select(
        "sales_key",
        "date_key",
        *_MATCH_KEYS[:3],
        F.abs("units_sold").alias("units"),
        F.when(is_return, -F.col("net_sales"))
        .otherwise(F.col("net_sales"))
        .alias("amount"),
        is_return.alias("is_return"),
    )
    return_match_keys = stage(
        transactions.filter("is_return").select(*_MATCH_KEYS).distinct(),
        "returned-terms",
    )
    candidates = lookup_join(
        transactions, return_match_keys, _MATCH_KEYS, "left_semi", null_safe=True
    ).distinct()
    order_cols = ["date_key", "is_return", "sales_key"]
    return_flag = F.col("is_return")
    count_exprs = {
        "sales": (~return_flag).cast("int"),
        "returns": return_flag.cast("int"),
    }
    # A return is unmatched if it raises the running excess of returns over sales to a new maximum.
    excess = F.when(return_flag, F.col("returns") + 1 - F.col("sales"))
    running_counts = aggregate_preceding(
        candidates, _MATCH_KEYS, order_cols, sums=count_exprs
    )
    unmatched_count = F.greatest("highest_excess", F.lit(0))
    match_index = (
        F.when(~return_flag, F.col("sales"))
        .when(excess > unmatched_count, -excess)
        .otherwise(F.col("returns") - unmatched_count)
    )
    indexed = aggregate_preceding(
        running_counts, _MATCH_KEYS, order_cols, maxima={"highest_excess": excess}
    ).withColumn("turn", match_index)

    def pair_value(from_return: bool, column: str) -> Column:
        return F.max(F.when(return_flag == from_return, F.col(column)))

    return (
        indexed.groupBy(*_MATCH_KEYS, "turn")
        .agg(
            pair_value(True, "sales_key").alias("return_key"),
            pair_value(True, "date_key").alias("return_date_key"),
            pair_value(False, "sales_key").alias("sale_key"),
            pair_value(False, "date_key").alias("sale_date_key"),
            (F.count("*") == 2).alias("matched"),
            F.bool_or("is_return").alias("has_return"),
        )
        .filter("has_return")
        .drop("turn", "has_return")
    )
