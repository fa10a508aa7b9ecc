"""Distributed row numbering and running aggregates that avoid sorting a whole table or group in one task.

Both range-partition the rows, compute results within each partition, and then apply an offset
from the preceding partitions. The partitioned data is staged because Spark samples the range
boundaries: offsets and rows must use the same boundaries, even after an executor is lost.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.sizing import shuffle_partitions
from ledgerloom.sources.scratch import stage

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order` must have no ties."""
    partitioned_df = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        ),
        "numbered",
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.col(output_col)
    ).drop("_range")


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    For a group's first row, sums are 0 and maxima are null. Use the maximum of `struct(order, value)`
    to emulate `lag`. Empty `keys` treats the table as one group. `order` must have no ties within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    if not keys:
        partitioned_df = partitioned_df.withColumn("_all", F.lit(True))
        keys = ["_all"]
    partitioned_df = stage(partitioned_df, "ranged")

    # Only a range's first group can start in an earlier range, so `offsets_df` has at most one row per range.
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(agg_fn(value).alias(name) for name, agg_fn, value in measures)
    )
    offsets_df = partials_df.select(
        *keys,
        "_range",
        F.count("*").over(preceding_ranges).alias("_earlier"),
        F.struct(
            *(
                agg_fn(name).over(preceding_ranges).alias(name)
                for name, agg_fn, _ in measures
            )
        ).alias("_carried"),
    ).filter(F.col("_earlier") > 0)

    preceding_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Use one task per range. Hash partitioning could send several ranges of a skewed group to the same task.
    running_df = partitioned_df.repartitionById(
        shuffle_partitions(df), "_range"
    ).withColumns(
        {name: agg_fn(value).over(preceding_rows) for name, agg_fn, value in measures}
    )
    return (
        join_null_safe(running_df, F.broadcast(offsets_df), [*keys, "_range"], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in sums
            }
        )
        .withColumns({name: F.greatest(name, f"_carried.{name}") for name in maxima})
        .drop("_all", "_range", "_earlier", "_carried")
    )
