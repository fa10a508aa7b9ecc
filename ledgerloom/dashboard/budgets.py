"""Budget vs. actual analysis: overruns, burn-down, variance percentiles and audit sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.money import MONEY_TYPE, money_sum_or_zero, ratio
from ledgerloom.operators.dedup import top_n_per_group
from ledgerloom.operators.estimates import estimate_quantiles
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.ordering import aggregate_preceding

# Line numbers are unique, so each audit sampling block has at most 2**12 rows.
_BLOCK_BITS = 12


def get_top_overruns(
    ledger: DataFrame, by: Sequence[str] = ("year", "quarter", "region"), n: int = 10
) -> DataFrame:
    """Return the top `n` budget overruns per slice, each with its share of the slice's total overspend."""
    overruns = (
        terms.with_slicers(ledger)
        .withColumn("variance", terms.variance())
        .filter(F.col("variance") > 0)
    )
    top_overruns = top_n_per_group(overruns, by, [F.desc("variance"), "line_no"], n)
    totals = overruns.groupBy(*by).agg(F.sum("variance").alias("overspent"))
    return join_null_safe(top_overruns, totals, by).select(
        *by,
        "position",
        "line_no",
        "transaction_id",
        "customer_id",
        F.col("variance").cast(MONEY_TYPE),
        ratio(F.col("variance"), F.col("overspent")).alias("overrun_share"),
    )


def compute_burn_down(
    ledger: DataFrame, by: Sequence[str] = ("region", "product_category")
) -> DataFrame:
    """Return the date each slice's cumulative spend first exceeded its annual budget, and the spend after that date."""
    daily_totals = ledger.groupBy(F.year("date").alias("year"), *by, "date").agg(
        money_sum_or_zero("budget_amount").alias("budget"),
        money_sum_or_zero("actual_amount").alias("actual"),
    )
    year_window = Window.partitionBy("year", *by)
    running_totals = daily_totals.withColumns(
        {
            "spent": F.sum("actual").over(year_window.orderBy("date")),
            "allowed": F.sum("budget").over(year_window),
        }
    )
    over_budget_date = F.when(F.col("spent") > F.col("allowed"), F.col("date"))
    return running_totals.groupBy("year", *by).agg(
        F.sum("budget").alias("annual_budget"),
        F.sum("actual").alias("annual_actual"),
        F.min(over_budget_date).alias("exhausted_on"),
        (F.sum("actual") - F.min_by("spent", over_budget_date))
        .cast(MONEY_TYPE)
        .alias("spent_after"),
    )


def estimate_variance_percentiles(
    ledger: DataFrame, by: Sequence[str] = ("region", "product_category")
) -> DataFrame:
    """Estimate the p50, p95 and p99 of budget variance using one mergeable sketch per slice."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = estimate_quantiles(
        terms.with_slicers(ledger), by, terms.variance(), quantiles
    )
    return estimates.select(
        *by, "value_count", *quantiles, F.col("greatest").alias("max_variance")
    )


def run_benford_test(ledger: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Measure how far the leading digits of each slice's actual amounts deviate from Benford's law.

    Fabricated amounts tend to deviate. Given a few thousand amounts, auditors treat a `mean_deviation`
    above 0.015 as grounds for review.
    """
    leading_digit = F.regexp_extract(F.col("actual_amount").cast("string"), "[1-9]", 0)
    excess = {
        d: F.avg((F.col("digit") == str(d)).cast("int")) - math.log10(1 + 1 / d)
        for d in range(1, 10)
    }
    max_excess = F.greatest(
        *(
            F.struct(share.alias("excess"), F.lit(d).alias("digit"))
            for d, share in excess.items()
        )
    )
    return (
        terms.with_slicers(ledger.filter(F.col("actual_amount") != 0))
        .withColumn("digit", leading_digit)
        .groupBy(*by)
        .agg(
            F.count("*").alias("amounts"),
            (sum(map(F.abs, excess.values())) / len(excess)).alias("mean_deviation"),
            max_excess["digit"].alias("most_overused_digit"),
            max_excess["excess"].alias("excess_share"),
        )
    )


def draw_audit_sample(ledger: DataFrame, points_per_year: int = 200) -> DataFrame:
    """Draw a systematic monetary-unit sample, selecting rows at evenly spaced points of each year's cumulative spend.

    The sample is deterministic, so an auditor can reproduce it. `hits` counts the sampling points in a row.
    Cumulative offsets are first computed per block of consecutive lines, so only the few blocks that
    contain a sampling point need their rows sorted.
    """
    output_columns = ("line_no", "year", "transaction_id", "actual_amount")
    spend = ledger.filter(F.col("actual_amount") != 0).withColumns(
        {
            "year": F.year("date"),
            "block": F.shiftright("line_no", _BLOCK_BITS),
            "weight": F.abs("actual_amount").cast(MONEY_TYPE),
        }
    )
    weight = F.col("weight")
    offset = F.col("before")
    year_total = F.col("year_total")

    def count_points_up_to(position: Column) -> Column:
        """Count the sampling points (k - 1/2) * total / n at or below `position`, using exact decimal arithmetic."""
        return F.call_function(
            "div", position * (2 * points_per_year) + year_total, year_total * 2
        )

    hits = (count_points_up_to(offset + weight) - count_points_up_to(offset)).cast(
        "int"
    )
    blocks = aggregate_preceding(
        spend.groupBy("year", "block").agg(F.sum(weight).alias("weight")),
        ["year"],
        ["block"],
        sums={"before": weight},
    )
    # Both tables are safe to broadcast: per year, they hold one row and at most `points_per_year` rows respectively.
    annual_totals = F.broadcast(
        blocks.groupBy("year").agg(F.sum(weight).alias("year_total"))
    )
    sampled_blocks = F.broadcast(
        blocks.join(annual_totals, "year").filter(hits > 0).drop("weight")
    )
    running_weight = F.sum(weight).over(
        Window.partitionBy("year", "block").orderBy("line_no")
    )
    return (
        spend.join(sampled_blocks, ["year", "block"])
        .withColumn("before", offset + running_weight - weight)
        .select(*output_columns, hits.alias("hits"))
        .filter(F.col("hits") > 0)
    )
