"""Date expressions that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `yyyy-mm`."""
    return F.concat(
        F.lpad(F.year(date_col), 4, "0"), F.lit("-"), F.lpad(F.month(date_col), 2, "0")
    )


def month_diff(end_date: Column | str, start_date: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
