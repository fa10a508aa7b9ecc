"""Typical budget variance per region, estimated by iterative outlier removal."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.sources.scratch import stage

# Widens the bounds to allow for floating-point error, so that a value exactly on a bound is kept.
_TOLERANCE_FACTOR = 1 + 1e-12


def trimmed_variance(ledger: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the mean and standard deviation of the variance ratio per region after iterative sigma clipping.

    A region's inliers always form an interval, so each pass is one aggregation over two staged columns
    filtered to the current bounds. Converged regions are excluded from later passes.
    """
    if num_stddevs < 1:
        raise ValueError("bounds narrower than one deviation could remove every value")
    value = F.col("value")
    ratios = stage(
        ledger.select("region", terms.variance_pct().alias("value")).dropna(), "ratios"
    )
    inliers = ratios.withColumn("all_rows", F.lit(None).cast("bigint"))
    margin = num_stddevs * _TOLERANCE_FACTOR * F.col("stddev_pct")
    low = F.col("mean_pct") - margin
    high = F.col("mean_pct") + margin
    has_outliers = (F.zeroifnull("stddev_pct") > 0) & (
        (F.col("least") < low) | (F.col("greatest") > high)
    )
    converged = []
    for iteration in count():
        region_stats = stage(
            inliers.groupBy("region").agg(
                F.count("*").alias("kept_rows"),
                F.coalesce(F.max("all_rows"), F.count("*")).alias("all_rows"),
                F.avg(value).alias("mean_pct"),
                F.stddev_samp(value).alias("stddev_pct"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            ),
            "regions",
        )
        converged.append(
            region_stats.filter(~has_outliers).withColumn("rounds", F.lit(iteration))
        )
        bounds = region_stats.filter(has_outliers).select(
            "region",
            "all_rows",
            F.greatest("least", low).alias("low"),
            F.least("greatest", high).alias("high"),
        )
        if bounds.isEmpty():
            break
        inliers = lookup_join(ratios, bounds, ["region"], "inner").filter(
            value.between(F.col("low"), F.col("high"))
        )
    removed_rows = (F.col("all_rows") - F.col("kept_rows")).alias("removed_rows")
    return union_all(converged).select(
        "region", "kept_rows", removed_rows, "rounds", "mean_pct", "stddev_pct"
    )
