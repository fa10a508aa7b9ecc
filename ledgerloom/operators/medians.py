"""Exact medians for columns of any cardinality.

Spark's `median` collects every distinct value in a single task. Here each pass builds a histogram of
bounded size, and the next pass refines only the bin that contains the median. The number of passes
depends on the precision of the values, not on the row count: amounts in cents take two or three.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first histogram is logarithmic; over the whole range of doubles it has under 200,000 bins.
BINS_PER_E_FOLD = 64
BINS_PER_REFINEMENT = 65_536


@dataclass
class _MedianSearch:
    """Search state for one column: the bounds containing its middle values, and their ranks within those bounds."""

    values: Column
    bounds: tuple[float, float] | None = None
    ranks: np.ndarray | None = None

    def bin(self) -> Column:
        if self.bounds is None:
            # The offset makes the log of even the smallest double positive, so bins of opposite signs never overlap.
            magnitude = F.floor((F.ln(F.abs(self.values)) + 750) * BINS_PER_E_FOLD)
            return F.signum(self.values).cast("bigint") * F.zeroifnull(magnitude)
        low, high = self.bounds
        return F.when(
            self.values.between(low, high),
            F.floor((self.values - low) / (high - low) * BINS_PER_REFINEMENT),
        )

    def narrow(self, histogram: pa.Table) -> float | None:
        """Return the median if the histogram determines it; otherwise narrow the bounds to its bin and return None."""
        counts, lows, highs = (
            histogram[name].to_numpy() for name in ("count", "low", "high")
        )
        cumulative_counts = np.cumsum(counts)
        if self.ranks is None:
            self.ranks = np.array(
                [(cumulative_counts[-1] + 1) // 2, cumulative_counts[-1] // 2 + 1]
            )
        lower_bin, upper_bin = np.searchsorted(cumulative_counts, self.ranks)
        if lower_bin != upper_bin or lows[lower_bin] == highs[lower_bin]:
            return float(highs[lower_bin] / 2 + lows[upper_bin] / 2)
        self.bounds = float(lows[lower_bin]), float(highs[lower_bin])
        self.ranks -= cumulative_counts[lower_bin] - counts[lower_bin]
        return None


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no non-null values.

    For an even count, the two middle values are averaged. Values must be finite.
    """
    medians = dict.fromkeys(columns)
    searches = {
        index: _MedianSearch(F.col(name).cast("double"))
        for index, name in enumerate(columns)
    }
    while searches:
        histograms = _compute_histograms(df, searches)
        for index, search in list(searches.items()):
            histogram = histograms.filter(pc.field("column") == index)
            median = medians[columns[index]] = (
                search.narrow(histogram) if histogram else None
            )
            if median is not None or not histogram:
                del searches[index]
    return medians


def _compute_histograms(df: DataFrame, searches: dict[int, _MedianSearch]) -> pa.Table:
    stack_args = [
        expr
        for index, search in searches.items()
        for expr in (F.lit(index), search.bin(), search.values)
    ]
    return (
        df.select(
            F.stack(F.lit(len(searches)), *stack_args).alias("column", "bin", "value")
        )
        .dropna(subset="bin")
        .groupBy("column", "bin")
        .agg(
            F.count("*").alias("count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by("bin")
    )
