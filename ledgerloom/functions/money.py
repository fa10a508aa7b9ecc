"""Sums, ratios and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def total(values: Column | str) -> Column:
    """Sum a column without casting it, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_sum_or_zero(amounts: Column | str) -> Column:
    """Sum amounts to two decimal places, returning 0 if there are no non-null values."""
    return total(amounts).cast(MONEY_TYPE)


def money_sum(amounts: Column | str) -> Column:
    """Sum amounts to two decimal places, returning null if there are no non-null values."""
    return F.sum(amounts).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(ratio(numerator, denominator))


def format_amount(
    amount: Column | str, group_mark: str = " ", decimal_mark: str = ","
) -> Column:
    """Format an amount with two decimals and thousands separators, regardless of locale. `group_mark` may be empty."""
    if not decimal_mark or group_mark == decimal_mark:
        raise ValueError(
            "the decimal mark must be given, and differ from the group mark"
        )
    formatted = F.replace(F.format_number(amount, 2), F.lit(","), F.lit("_"))
    return F.replace(
        F.replace(formatted, F.lit("."), F.lit(decimal_mark)),
        F.lit("_"),
        F.lit(group_mark),
    )
