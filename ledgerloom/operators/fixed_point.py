"""Distributed fixed-point iteration with Anderson acceleration (Anderson, 1965).

The unknowns and their recent history stay in a DataFrame regardless of size. Each iteration collects only
a few inner products to the driver.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.errors import JobError
from ledgerloom.sources.scratch import stage

# Maximum number of previous iterations used for extrapolation.
_HISTORY_SIZE = 10
# An unaccelerated step lowers the loss unless rounding prevents it, so this many non-improving iterations mean a stall.
_PATIENCE = 3 * _HISTORY_SIZE
_ROUNDING_TOLERANCE = 1e-12


def solve_fixed_point(
    start: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    error: Column,
    loss: Column,
    tolerance: float,
    longest_leap: float = float("inf"),
) -> DataFrame:
    """Iteratively update the `value` of each `unknown` until the aggregate `error` is within `tolerance`.

    `step_fn` maps the current values to each unknown's unaccelerated `step`, plus any columns that `error` and
    `loss` need. Unaccelerated steps must lower the loss and are the fallback when an extrapolation raises it.
    `longest_leap` caps how far a value may deviate from its unaccelerated update. Raises `JobError` if the
    iteration stalls.
    """
    empty_history = F.array().cast("array<double>")
    state = start.select(
        "unknown", "value", empty_history.alias("steps"), empty_history.alias("results")
    )
    history_len = 0
    fallback = None
    accepted_loss = np.inf
    best_metrics, stall_count = np.full(2, np.inf), 0
    while stall_count < _PATIENCE:
        history = {
            "steps": F.array_prepend("steps", F.col("step")),
            "results": F.array_prepend("results", F.col("value") + F.col("step")),
        }
        candidate = stage(
            step_fn(state.select("unknown", "value"))
            .join(state, "unknown")
            .withColumns(history),
            "round",
        )
        current_error, current_loss, inner_products = candidate.agg(
            F.zeroifnull(error), loss, _inner_products(history_len)
        ).first()
        if current_error <= tolerance:
            return candidate.select("unknown", "value")
        stall_count = (
            0
            if (best_metrics > (current_error, current_loss)).any()
            else stall_count + 1
        )
        best_metrics = np.fmin(best_metrics, (current_error, current_loss))
        if history_len > 1 and not current_loss <= accepted_loss + _ROUNDING_TOLERANCE:
            state, history_len = fallback, 1
            continue
        fallback = _next_state(candidate, [], longest_leap)
        accepted_loss = current_loss
        state = _next_state(
            candidate,
            _solve_mixing_coefficients(inner_products, history_len),
            longest_leap,
        )
        history_len = min(history_len + 1, _HISTORY_SIZE)
    raise JobError(
        f"the iteration stopped improving at an error of {best_metrics[0]:.3g}, above its tolerance {tolerance:g}"
    )


def _inner_products(history_len: int) -> Column:
    """Return the upper triangle of the Gram matrix of the latest step and the differences between successive steps."""
    vectors = [
        "steps[0]",
        *(f"(steps[{lag}] - steps[{lag + 1}])" for lag in range(history_len)),
    ]
    sums = (
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(vectors, 2)
    )
    return F.expr(f"array({', '.join(sums)})")


def _solve_mixing_coefficients(
    inner_products: list[float], history_len: int
) -> list[float]:
    """Solve for the least-squares combination of step differences that approximates the latest step."""
    gram = np.zeros((history_len + 1, history_len + 1))
    gram[np.triu_indices_from(gram)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(gram.diagonal()[1:])
    norms[norms == 0] = 1
    coefficients, *_ = np.linalg.lstsq(
        gram[1:, 1:] / np.outer(norms, norms), gram[0, 1:] / norms, rcond=1e-13
    )
    return (coefficients / norms).tolist()


def _next_state(
    candidate: DataFrame, coefficients: list[float], longest_leap: float
) -> DataFrame:
    deltas = (
        f"{weight!r}D * (results[{lag}] - results[{lag + 1}])"
        for lag, weight in enumerate(coefficients)
    )
    correction = F.greatest(
        F.least(F.expr(" + ".join(deltas) or "0D"), F.lit(longest_leap)),
        F.lit(-longest_leap),
    )
    history = (
        F.slice(name, 1, min(len(coefficients) + 1, _HISTORY_SIZE)).alias(name)
        for name in ("steps", "results")
    )
    return candidate.select(
        "unknown", (F.col("results")[0] - correction).alias("value"), *history
    )
