"""Monthly revenue forecasts that combine shared seasonality and growth with a per-category level and drift.

A single category is too noisy to estimate seasonality from, so it is fitted on total revenue.
"""

from datetime import date
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label, month_diff
from ledgerloom.functions.money import total
from ledgerloom.operators.joins import join_null_safe, lookup_join
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.scratch import literal_table, scratch_scope, stage

# All months contribute to the fit, with weights that decay exponentially at this half-life.
HALF_LIFE_MONTHS = 36
# Prior scales for annual growth and monthly seasonal effects, in log revenue. With short or noisy
# history, estimates shrink towards zero growth and no seasonality accordingly.
USUAL_GROWTH, USUAL_SEASON = 0.15, 0.2
# Fraction of a category's drift from the shared curve that is expected to persist.
DRIFT_DAMPING = 0.5
# Shrinks the drift by half given one year of history: the sum of squared deviations of 12 months from their mean.
DRIFT_PRIOR = 143


def _monthly_revenue(ledger: DataFrame, start: date) -> DataFrame:
    """Sum revenue by category and `step`, the month offset from `start`."""
    step = month_diff("date", F.lit(start)).alias("step")
    return ledger.groupBy("product_category", step).agg(
        total("revenue").cast("double").alias("revenue")
    )


def _month_weights(steps: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Downweight old months, and very low-revenue ones where a few misdated rows would imply spurious steep growth."""
    volume_weights = np.minimum(2 * revenue / np.quantile(revenue, 0.75), 1) ** 2
    return volume_weights * 0.5 ** ((steps.max() - steps) / HALF_LIFE_MONTHS)


def _fit_seasonal_trend(
    past_steps: np.ndarray, revenue: np.ndarray, weights: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Predict relative revenue at `steps` as constant growth times a seasonal factor, by weighted ridge regression.

    The noise variance, which sets the regularization strength, is chosen to maximize the marginal likelihood.
    """

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [USUAL_GROWTH * offsets / 12, USUAL_SEASON * np.eye(12)[offsets % 12]]
        )

    x_mean = np.average(build_design_matrix(past_steps), axis=0, weights=weights)
    log_revenue = np.log(revenue)
    x = np.sqrt(weights)[:, None] * (build_design_matrix(past_steps) - x_mean)
    y = np.sqrt(weights) * (log_revenue - np.average(log_revenue, weights=weights))
    degrees_of_freedom = weights.sum() ** 2 / (weights**2).sum() - 1

    def fit_ridge(noise_variance: float) -> tuple[float, np.ndarray]:
        precision = np.eye(len(x_mean)) + x.T @ x / noise_variance
        coefficients = np.linalg.solve(precision, x.T @ y / noise_variance)
        ridge_loss = (
            (y - x @ coefficients) ** 2
        ).sum() / noise_variance + coefficients @ coefficients
        return (
            ridge_loss
            + degrees_of_freedom * np.log(noise_variance)
            + np.linalg.slogdet(precision)[1],
            coefficients,
        )

    _, coefficients = min(map(fit_ridge, np.geomspace(1, 1e-10, 81)), key=itemgetter(0))
    # Clip the exponent so that a date that is centuries off cannot cause an overflow.
    return np.exp(
        np.clip((build_design_matrix(steps) - x_mean) @ coefficients, -20, 20)
    )


def forecast_revenue(ledger: DataFrame, start: date, months: int = 6) -> DataFrame:
    """Forecast revenue per category from the month of `start`, with the trailing 12-month mean as a `baseline`.

    Only earlier months are read.
    """
    start = start.replace(day=1)
    step, revenue = F.col("step"), F.col("revenue")
    history = stage(
        _monthly_revenue(ledger.filter(F.col("date") < start), start), "monthly-revenue"
    )
    # Collects one row per calendar month. A month without positive revenue has no logarithm and would have no weight.
    totals = (
        history.groupBy(step)
        .agg(F.sum(revenue).alias("revenue"))
        .filter(revenue > 0)
        .collect()
    )
    past_steps, past_revenue = map(
        np.array, zip(*sorted(totals) or [(-1, 1.0)], strict=True)
    )
    weights = _month_weights(past_steps, past_revenue)
    fitted, projected = np.split(
        _fit_seasonal_trend(
            past_steps, past_revenue, weights, np.append(past_steps, range(months))
        ),
        [len(past_steps)],
    )

    # Fit a weighted linear trend to each category's revenue relative to the curve. Inactive months add 0 to its sums.
    exposure = weights * fitted
    mean_step = float(np.average(past_steps, weights=exposure))
    regularized_sxx = float(exposure @ (past_steps - mean_step) ** 2) + DRIFT_PRIOR
    weights_df = literal_table(
        ledger.sparkSession,
        zip(past_steps.tolist(), weights.tolist()),
        "step int, weight double",
    )
    weighted_revenue = F.col("weight") * revenue
    centred_step = step - mean_step
    trends = (
        lookup_join(history, weights_df, ["step"])
        .groupBy("product_category")
        .agg(
            (total(F.when(step >= -12, revenue)) / 12).alias("baseline"),
            (total(weighted_revenue) / float(exposure.sum())).alias("level"),
            (
                total(centred_step * weighted_revenue) * DRIFT_DAMPING / regularized_sxx
            ).alias("drift"),
        )
    )
    return trends.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    ).select(
        "product_category",
        month_label(F.add_months(F.lit(start), step)).alias("month_year"),
        "baseline",
        (
            F.get(F.lit(projected.tolist()), step)
            * (F.col("level") + F.col("drift") * centred_step)
        ).alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame, ledger: DataFrame, start: date) -> DataFrame:
    """Return one row with the total absolute forecast and baseline errors, up to the ledger's latest month."""
    holdout = ledger.filter(F.col("date") >= start.replace(day=1))
    month = month_label("date").alias("month_year")
    actuals = holdout.groupBy("product_category", month).agg(
        F.sum("revenue").alias("actual")
    )
    errors = {
        name: F.abs(F.col(name) - F.zeroifnull("actual"))
        for name in ("forecast", "baseline")
    }
    return (
        join_null_safe(forecasts, actuals, ["product_category", "month_year"], "left")
        .filter(F.col("month_year") <= holdout.agg(month_label(F.max("date"))).scalar())
        .agg(
            F.count("*").alias("tested_rows"),
            *(F.sum(error).alias(f"{name}_error") for name, error in errors.items()),
        )
    )


@scratch_scope()
def publish_forecast(
    ledger: DataFrame, start: date, output_dir: str, months: int = 6
) -> DataFrame:
    """Write `forecasts` and their `quality` metrics under `output_dir`, and return the forecasts."""
    forecasts = write_parquet(
        forecast_revenue(ledger, start, months), f"{output_dir}/forecasts"
    )
    write_parquet(forecast_errors(forecasts, ledger, start), f"{output_dir}/quality")
    return forecasts
