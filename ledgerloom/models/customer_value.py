"""Expected future customer profit, modelled as the value function of a discounted Markov chain.

A state is a transaction's segment, region and category, and customers move between states from one
transaction to the next until they churn or stop.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.fixed_point import solve_fixed_point
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.operators.sizing import fits_broadcast
from ledgerloom.sources.scratch import persist_as_table, scratch_scope, stage

STATE_COLUMNS = ("segment", "region", "product_category")
_SWEEPS_PER_ROUND = 4


@scratch_scope()
def expected_value(
    ledger: DataFrame, discount: float = 0.9, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the mean profit, continuation rate and expected discounted profit for each state."""
    if not 0 < discount < 1:
        raise ValueError("the discount must lie strictly between 0 and 1")
    incoming = stage(_aggregate_transitions(ledger), "arrivals")
    outgoing = incoming.dropna(subset="origin").select(
        F.col("origin").alias("state"),
        F.col("state").alias("successor"),
        F.col("rows").alias("continued"),
    )
    states = stage(
        union_all([incoming, outgoing])
        .groupBy("state")
        .agg(
            F.sum("rows").alias("transactions"),
            F.zeroifnull(ratio(F.sum("profit"), F.sum("profits"))).alias("mean_profit"),
            (total("continued") / F.sum("rows")).alias("continue_rate"),
        ),
        "states",
    )
    weight = discount * F.col("continued") / F.col("transactions")
    moves = lookup_join(outgoing, states, ["state"]).select(
        "state", "successor", weight
    )
    moves = stage(moves.toDF("unknown", "successor", "weight"), "moves")
    profits = states.select("state", "mean_profit").toDF("unknown", "value")
    # Each sweep is a contraction by the discount factor, so the largest step bounds the remaining error of any value.
    max_step = F.max(F.abs("step"))
    error_bound = F.try_divide(
        max_step / (1 - discount**_SWEEPS_PER_ROUND), F.max(F.abs("value"))
    )
    step_fn = partial(_value_iteration_step, moves, profits)
    values = solve_fixed_point(
        profits, step_fn, error=error_bound, loss=max_step, tolerance=tolerance
    )
    result = states.join(values.toDF("state", "expected_profit"), "state")
    return persist_as_table(
        result.select("state.*", *result.columns[1:]), "customer-value"
    )


def _aggregate_transitions(ledger: DataFrame) -> DataFrame:
    """Aggregate row counts and profit by `state` and `origin`, the customer's previous state.

    `origin` is null for a customer's first transaction and after churn.
    """
    transactions = ledger.filter(terms.is_named_customer()).select(
        "customer_id",
        "date",
        "line_no",
        F.struct(*STATE_COLUMNS).alias("state"),
        terms.is_churn().alias("churned"),
        terms.profit().alias("profit"),
    )
    state_record = F.struct(
        "date", "line_no", F.when(~F.col("churned"), F.col("state")).alias("origin")
    )
    return (
        aggregate_preceding(
            transactions,
            ["customer_id"],
            ["date", "line_no"],
            maxima={"previous": state_record},
        )
        .groupBy("state", "previous.origin")
        .agg(
            F.count("*").alias("rows"),
            F.sum("profit").alias("profit"),
            F.count("profit").alias("profits"),
        )
    )


def _value_iteration_step(
    moves: DataFrame, profits: DataFrame, values: DataFrame
) -> DataFrame:
    """Run several value iteration sweeps and return the change in each state's value as `step`."""
    # Every sweep has one row per state, so the broadcast size check only needs to run once.
    can_broadcast = fits_broadcast(values)
    current_values = values
    for _ in range(_SWEEPS_PER_ROUND):
        successor_values = current_values.toDF("successor", "value")
        if can_broadcast:
            joined = moves.join(F.broadcast(successor_values), "successor")
        else:
            joined = lookup_join(
                moves, stage(successor_values, "values"), ["successor"]
            )
        addends = profits.union(
            joined.select("unknown", F.col("weight") * F.col("value"))
        )
        current_values = addends.groupBy("unknown").agg(F.sum("value").alias("value"))
    return (
        addends.union(values.select("unknown", -F.col("value")))
        .groupBy("unknown")
        .agg(F.sum("value").alias("step"))
    )
