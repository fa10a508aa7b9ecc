"""Broadcast and partitioning heuristics that use optimizer size estimates without running a job.

Sizes are known for files and literal tables, but overestimated after a join. Stage a derived
DataFrame to get an accurate size.
"""

from pyspark.sql import DataFrame

_MIN_BYTES_PER_TASK = 128 * 1024
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(source_df: DataFrame) -> int:
    """Estimate a partition count for derived data from core count and source size, capped at the shuffle partitions.

    Use where AQE falls short: it does not coalesce tiny cached partitions, and over-coalesces small but expensive ones.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return min(
        shuffle_partitions(source_df),
        max(num_cores, estimated_bytes(source_df) // _MIN_SPLIT_BYTES),
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the data fits in one file split, so grouping needs no shuffle."""
    return df.coalesce(1) if estimated_bytes(df) <= _MIN_SPLIT_BYTES else df


def ensure_parallelism(df: DataFrame, row_id_col: str) -> DataFrame:
    """Repartition before expensive per-row work if there are too few input splits to use the available cores.

    This can happen with a small table or a large, non-splittable file.
    """
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    num_splits = max(
        scans.apply(index).execute().getNumPartitions() for index in range(scans.size())
    )
    return (
        df.repartition(num_tasks, row_id_col)
        if 2 * max(num_splits, 1) <= num_tasks
        else df
    )
