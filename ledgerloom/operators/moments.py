"""Mergeable summary statistics for computing weighted standard deviations without replicating rows."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def summarize_moments(values: Column | str) -> Column:
    """Aggregate values into a struct of count (`n`), `mean` and sum of squared deviations (`squares`)."""
    count = F.count(values)
    return _summary_struct(count, F.avg(values), F.var_pop(values) * count)


def weight_summary(summary: Column, weight: Column) -> Column:
    """Apply a frequency weight to a summary, as if each value occurred `weight` times."""
    return _summary_struct(
        summary["n"] * weight, summary["mean"], summary["squares"] * weight
    )


def merge(summary: Column, window: WindowSpec | None = None) -> Column:
    """Merge partial summaries into one, as a group aggregate or over `window` if given."""

    def apply_window(agg_expr: Column) -> Column:
        return agg_expr if window is None else agg_expr.over(window)

    n, mean = summary["n"], summary["mean"]
    count = apply_window(F.sum(n))
    grand_mean = F.try_divide(apply_window(F.sum(n * mean)), count)
    # Compute the between-group sum of squares in one pass. Covariances stay numerically stable when
    # the mean is much larger than the spread, whereas subtracting raw squares loses precision.
    ss_between = apply_window(F.count(mean)) * (
        apply_window(F.covar_pop(n * mean, mean))
        - grand_mean * apply_window(F.covar_pop(n, mean))
    )
    return _summary_struct(
        count,
        grand_mean,
        apply_window(F.sum(summary["squares"])) + F.greatest(ss_between, F.lit(0.0)),
    )


def sample_stddev(summary: Column) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    return F.when(summary["n"] > 1, F.sqrt(summary["squares"] / (summary["n"] - 1)))


def _summary_struct(n: Column, mean: Column, sum_of_squares: Column) -> Column:
    return F.struct(n.alias("n"), mean.alias("mean"), sum_of_squares.alias("squares"))
