"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_months(
    monthly_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start_month: Column,
    end_month: Column,
) -> DataFrame:
    """Zero-fill the missing months of each series from `start_month` to `end_month`, inclusive.

    `monthly_df` must have one row per series and `month`, where `month` is the first day of a month in
    that range. Each row is exploded up to the next row in its series, which avoids a calendar join.
    """
    month_window = Window.partitionBy(*keys).orderBy("month")
    intervals_df = monthly_df.withColumns(
        {
            "_from": F.when(
                F.row_number().over(month_window) == 1, start_month
            ).otherwise(F.col("month")),
            "_to": F.coalesce(
                F.add_months(F.lead("month").over(month_window), -1), end_month
            ),
        }
    )
    exploded_df = intervals_df.withColumn(
        "_month", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH")))
    )
    is_source_month = F.col("_month") == F.col("month")
    return exploded_df.select(
        *keys,
        F.col("_month").alias("month"),
        *(
            F.when(is_source_month, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
