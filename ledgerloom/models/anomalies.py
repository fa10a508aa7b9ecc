"""Rank transactions for review by how anomalous their amounts and claims are.

Each transaction is compared with its peer group (same category and region) and with the customer's
other transactions. Each signal is scored by its surprisal, roughly its negative log probability,
so signal scores are additive and the largest one is reported as the main reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.money import total
from ledgerloom.models.features import clip, log_ratio, log_magnitude
from ledgerloom.operators import moments
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.sources.scratch import stage

PEER_GROUP_KEYS = ("product_category", "region")
MAGNITUDE_SIGNALS = (
    "size",
    "spend_to_budget",
    "revenue_to_budget",
    "cost_to_revenue",
    "claim_to_revenue",
)
EVENT_SIGNALS = ("claim", "unflagged_claim", "negative_revenue", "unbudgeted_spend")
_OUTPUT_COLUMNS = ("line_no", "transaction_id", "date", "customer_id", *PEER_GROUP_KEYS)

# Prior weights, in rows, that shrink the statistics of small groups towards the broader baseline.
PEER_PRIOR_ROWS = 5
CUSTOMER_PRIOR_ROWS = 5
MIN_DEVIATION = 0.05
# Caps a single transaction's contribution to its customer's baseline, in standard deviations.
MAX_Z_SCORE = 3.0


def _compute_signals(ledger: DataFrame) -> DataFrame:
    """Return transactions with `MAGNITUDE_SIGNALS` on a log scale and `EVENT_SIGNALS` as 0/1 indicators."""
    signals = {
        "size": log_magnitude("budget_amount"),
        "spend_to_budget": log_ratio("actual_amount", "budget_amount"),
        "revenue_to_budget": log_ratio("revenue", "budget_amount"),
        "cost_to_revenue": log_ratio("cost", "revenue"),
        "claim_to_revenue": log_ratio("claim_amount", "revenue"),
        "claim": terms.is_claim(),
        "unflagged_claim": (F.col("claim_amount") > 0) & ~terms.is_claim(),
        "negative_revenue": F.col("revenue") < 0,
        "unbudgeted_spend": (F.col("budget_amount") == 0)
        & (F.col("actual_amount") > 0),
    }
    return ledger.select(
        *_OUTPUT_COLUMNS,
        *(signal.cast("double").alias(name) for name, signal in signals.items()),
    )


def _compute_peer_stats(signals: DataFrame) -> DataFrame:
    """Return a `usual_<signal>` struct with each signal's smoothed `mean` and `deviation` per category and region."""
    names = (*MAGNITUDE_SIGNALS, *EVENT_SIGNALS)
    groups = stage(
        signals.groupBy(*PEER_GROUP_KEYS).agg(
            *(moments.summarize_moments(name).alias(name) for name in names)
        ),
        "peers",
    )
    overall = groups.agg(
        *(moments.merge(F.col(name)).alias(name) for name in names)
    ).first()

    def smooth_stats(name: str) -> Column:
        group_moments, prior = F.col(name), overall[name]
        prior_mean, prior_variance = (
            (prior.mean, prior.squares / prior.n) if prior.n else (0.0, 0.0)
        )
        effective_n = group_moments["n"] + PEER_PRIOR_ROWS
        stddev = F.sqrt(
            (F.zeroifnull(group_moments["squares"]) + PEER_PRIOR_ROWS * prior_variance)
            / effective_n
        )
        return F.struct(
            (
                (
                    F.zeroifnull(group_moments["n"] * group_moments["mean"])
                    + PEER_PRIOR_ROWS * prior_mean
                )
                / effective_n
            ).alias("mean"),
            F.greatest(stddev, F.lit(MIN_DEVIATION)).alias("deviation"),
        ).alias(f"usual_{name}")

    return groups.select(*PEER_GROUP_KEYS, *map(smooth_stats, names))


def _clipped_z_score(name: str) -> Column:
    return clip(F.col(name), -MAX_Z_SCORE, MAX_Z_SCORE)


def _compute_customer_deviations(standardized: DataFrame) -> DataFrame:
    """Return `habit_<signal>` structs with the `sum` and count (`rows`) of clipped z-scores per named customer."""
    aggregations = (
        F.struct(
            total(_clipped_z_score(name)).alias("sum"), F.count(name).alias("rows")
        ).alias(f"habit_{name}")
        for name in MAGNITUDE_SIGNALS
    )
    return (
        standardized.filter(terms.is_named_customer())
        .groupBy("customer_id")
        .agg(*aggregations)
    )


def _signal_anomaly_score(name: str) -> Column:
    if name in EVENT_SIGNALS:
        return F.when(F.col(name) == 1, -F.ln(f"usual_{name}.mean"))
    # Use a leave-one-out customer baseline so that an outlier cannot lower its own score.
    customer_baseline = (F.col(f"habit_{name}.sum") - _clipped_z_score(name)) / (
        F.col(f"habit_{name}.rows") - 1 + CUSTOMER_PRIOR_ROWS
    )
    residual = F.col(name) - F.zeroifnull(customer_baseline)
    return residual * residual / 2


def rank_anomalies(ledger: DataFrame) -> DataFrame:
    """Return every transaction with its anomaly `score`, `main_reason` and `position` in the review queue."""
    signals = stage(_compute_signals(ledger), "signals")
    names = (*MAGNITUDE_SIGNALS, *EVENT_SIGNALS)
    standardized = lookup_join(
        signals, _compute_peer_stats(signals), PEER_GROUP_KEYS, null_safe=True
    ).withColumns(
        {
            name: (F.col(name) - F.col(f"usual_{name}.mean"))
            / F.col(f"usual_{name}.deviation")
            for name in MAGNITUDE_SIGNALS
        }
    )
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("signal"))
            for name in names
        )
    )
    scored = (
        lookup_join(
            standardized,
            stage(_compute_customer_deviations(standardized), "habits"),
            ["customer_id"],
        ).withColumns(
            {name: F.zeroifnull(_signal_anomaly_score(name)) for name in names}
        )
        # Round the score so that floating-point summation order in the baselines cannot change the ranking.
        .select(
            *_OUTPUT_COLUMNS,
            (F.rint(sum(map(F.col, names)) * 1e6) / 1e6).alias("score"),
            top_signal["signal"].alias("main_reason"),
        )
    )
    return number_rows(scored, [F.desc("score"), "line_no"], "position")
