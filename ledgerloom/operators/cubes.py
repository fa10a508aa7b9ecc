"""Exact distinct counts for every grouping set of a cube, without replicating each row per grouping set.

When a member's rows are sorted by the dimensions, a row is that member's first in a group if and only if
it differs from the previous row in the grouping columns. One sort therefore covers every grouping set that
is a prefix of its order, and six sorts after one shuffle cover the sixteen grouping sets of four dimensions.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.sizing import estimate_partition_count


def count_distinct_cube(
    df: DataFrame,
    member_col: str,
    dimensions: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Count distinct `member_col` values as `members`, grouped by `within` and each subset of `dimensions`.

    Rolled-up dimensions are null and are identified by the `level` bitmask, like Spark's `grouping_id`.
    """
    bits = {name: 2**position for position, name in enumerate(reversed(dimensions))}
    # Deduplicate to one row per member and combination of dimensions.
    deduped = (
        df.select(member_col, *within, *dimensions)
        .distinct()
        .repartition(estimate_partition_count(df), member_col)
    )
    is_first: dict[int, Column] = {}
    for index, (order, grouping_sets) in enumerate(_covering_rollup_orders(dimensions)):
        window = Window.partitionBy(member_col, *within).orderBy(*order)
        deduped = deduped.withColumn(
            f"_previous_{index}", F.lag(F.struct(*dimensions)).over(window)
        )
        previous = F.col(f"_previous_{index}")
        for grouping_set in grouping_sets:
            level = sum(bit for name, bit in bits.items() if name not in grouping_set)
            changes = (
                ~previous[name].eqNullSafe(F.col(name))
                for name in dimensions
                if name in grouping_set
            )
            is_first[level] = reduce(or_, changes, previous.isNull())

    first_row_counts = F.array(
        *(F.count_if(is_first[level]) for level in sorted(is_first))
    )
    return (
        deduped.groupBy(*within, *dimensions)
        .agg(first_row_counts.alias("firsts"))
        .select(*within, *dimensions, F.posexplode("firsts").alias("level", "members"))
        .withColumns(
            {
                name: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name))
                for name, bit in bits.items()
            }
        )
        .groupBy(*within, "level", *dimensions)
        .agg(F.sum("members").alias("members"))
    )


def _covering_rollup_orders(
    dimensions: Sequence[str],
) -> Iterator[tuple[tuple[str, ...], set[frozenset[str]]]]:
    """Greedily pick sort orders whose prefixes cover all grouping sets, yielding each with the sets it newly covers."""
    prefixes = {
        order: {frozenset(order[:size]) for size in range(len(dimensions) + 1)}
        for order in permutations(dimensions)
    }
    uncovered = set().union(*prefixes.values())
    while uncovered:
        best_order = max(prefixes, key=lambda order: len(prefixes[order] & uncovered))
        yield best_order, prefixes[best_order] & uncovered
        uncovered -= prefixes[best_order]
