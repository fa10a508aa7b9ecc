"""Distribution drift between a newer ledger and the baseline used to fit fill values and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.ledger.schema import AMOUNT_COLUMNS, LABEL_COLUMNS
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.scratch import stage

DRIFT_COLUMNS = (*AMOUNT_COLUMNS, *LABEL_COLUMNS, "region")
# Added to each bin count, so that a bin present in only one ledger gives a large but finite term.
_SMOOTHING = 0.5


def _assign_bin(column: str) -> Column:
    """Bin labels by value and amounts by the largest power of two <= their magnitude, keeping the sign.

    Magnitudes below 1 go to bin 0.
    """
    if column not in AMOUNT_COLUMNS:
        return F.col(column)
    magnitude = F.least(F.abs(F.col(column).cast("double")), F.lit(2.0**62)).cast(
        "bigint"
    )
    power = F.when(
        magnitude > 0,
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(magnitude)) - 1
        ),
    )
    return (F.signum(column).cast("bigint") * F.zeroifnull(power)).cast("string")


def compute_population_drift(
    baseline_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Compute the population stability index (PSI) between two typed ledgers for each amount and label column.

    Also reports the bin that contributes most to the PSI. Nulls form their own bin.
    By convention, a PSI below 0.1 is stable and one above 0.25 indicates a shift.
    """
    binned = union_all(
        ledger.select(
            F.lit(is_newer).alias("is_newer"),
            *(_assign_bin(name).alias(name) for name in DRIFT_COLUMNS)
        )
        for is_newer, ledger in ((False, baseline_df), (True, current_df))
    )
    bin_counts = stage(
        binned.unpivot("is_newer", None, "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(
            (F.count_if(~F.col("is_newer")) + _SMOOTHING).alias("older"),
            (F.count_if("is_newer") + _SMOOTHING).alias("newer"),
        ),
        "bins",
    )
    # Small enough to broadcast: one row per compared column.
    totals = F.broadcast(
        bin_counts.groupBy("column_name").agg(
            F.sum("older").alias("olders"), F.sum("newer").alias("newers")
        )
    )
    baseline_share = F.col("older") / F.col("olders")
    current_share = F.col("newer") / F.col("newers")
    psi_term = (current_share - baseline_share) * F.ln(current_share / baseline_share)
    return (
        bin_counts.join(totals, "column_name")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("bins"),
            F.sum(psi_term).alias("stability_index"),
            F.min(F.struct(-F.round(psi_term, 12), "bin"))["bin"].alias(
                "most_shifted_bin"
            ),
        )
    )
