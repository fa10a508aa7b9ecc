"""Feature engineering for ledger rows. Amounts are roughly log-normal, so sizes and ratios are log-transformed."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import ratio


def split_by_cutoff(ledger: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into a training set (before the cutoff) and a scoring set (on or after it)."""
    return ledger.filter(F.col("date") < cutoff), ledger.filter(F.col("date") >= cutoff)


def log_magnitude(amount_col: str) -> Column:
    """Return the natural log of the absolute amount, or null if it is 0."""
    return F.ln(F.abs(amount_col))


def log_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Return the natural log of the absolute ratio of two amounts, or null if either is 0."""
    return F.ln(F.abs(ratio(F.col(numerator_col), F.col(denominator_col))))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip the value to the given bounds, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def transaction_features() -> dict[str, Column]:
    """Return a transaction's size and ratio features. Ratios are clipped to limit the effect of data entry errors."""
    return {
        "size": F.coalesce(
            log_magnitude("budget_amount"), log_magnitude("actual_amount")
        ),
        "overspend": clip(log_ratio("actual_amount", "budget_amount"), -1, 1),
        "income": clip(log_ratio("revenue", "budget_amount"), -3, 3),
        "cost_share": clip(log_ratio("cost", "revenue"), -5, 3),
        "orders": F.log1p(F.abs(F.col("orders_count").cast("double"))),
    }


def feature_column_names(features: Iterable[str]) -> list[str]:
    """Return the names of the columns that `with_feature_columns` adds."""
    return [f"{prefix}_{name}" for name in features for prefix in ("x", "no")]


def with_feature_columns(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each numeric feature with nulls imputed as 0, plus an indicator so models can learn from missing values."""
    return (
        df.withColumns(
            {f"x_{name}": value.cast("double") for name, value in features.items()}
        )
        .withColumns(
            {f"no_{name}": F.isnull(f"x_{name}").cast("double") for name in features}
        )
        .fillna(0.0, feature_column_names(features))
    )
