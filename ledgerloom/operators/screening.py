"""Row-level validation helpers for flagging rule violations and collecting findings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASONS_COLUMN = "reject_reasons"


def with_reasons(rows: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """Add `reject_reasons`: the semicolon-separated names of violated rules, or an empty string for valid rows."""
    return rows.withColumn(
        REJECT_REASONS_COLUMN,
        F.concat_ws(
            ";", *(F.when(condition, reason) for reason, condition in faults.items())
        ),
    )


def is_rejected() -> Column:
    """Return a predicate matching rows that failed validation."""
    return F.col(REJECT_REASONS_COLUMN) != ""


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reject_reasons` column."""
    return validated_df.filter(~is_rejected()).drop(REJECT_REASONS_COLUMN)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reject reasons."""
    return validated_df.filter(is_rejected())


def build_findings_array(
    checks: Iterable[tuple[Column, Mapping[str, Column]]],
) -> Column:
    """Build an array with one struct for each `(condition, fields)` check whose condition is true."""
    structs = (
        F.when(
            condition, F.struct(*(value.alias(name) for name, value in fields.items()))
        )
        for condition, fields in checks
    )
    return F.array_compact(F.array(*structs))
