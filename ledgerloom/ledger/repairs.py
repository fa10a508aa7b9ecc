"""Individual cleaning transformations. Each takes a DataFrame and changes only its target columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import parsing
from ledgerloom.functions.money import format_amount
from ledgerloom.functions.text import tidy_label
from ledgerloom.ledger import date_formats
from ledgerloom.ledger.schema import (
    AMOUNT_COLUMNS,
    FLAG_COLUMNS,
    LABEL_COLUMNS,
    UNSIGNED_AMOUNT_COLUMNS,
)

# Pass one of these instead of a date pattern to infer the format from all of a ledger's dates or from its first.
BY_MOST_DATES, BY_FIRST_DATE = "auto", "first"

_OPTIONAL_TIME_PATTERN = "[[ ]['T']H:mm[:ss][.SSSSSS]]"
# Detectable date formats, in order of preference. None is plain year-month-day.
DATE_PATTERNS = (
    None,
    *(
        pattern + _OPTIONAL_TIME_PATTERN
        for pattern in (
            "yyyy-M-d",
            "yyyy/M/d",
            "M/d/yyyy",
            "d/M/yyyy",
            "M-d-yyyy",
            "d-M-yyyy",
            "d.M.yyyy",
        )
    ),
    "yyyyMMdd",
    "d MMM yyyy",
    "MMM d, yyyy",
)


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {name: transform(F.col(f"`{name.replace('`', '``')}`")) for name in columns}
    )


def _raise_parse_error(value_type: str, text: Column) -> Column:
    return F.raise_error(F.format_string(f"unreadable {value_type}: %s", text))


def clear_missing_tokens(
    rows: DataFrame, tokens: Sequence[str] = parsing.MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with nulls in every string column."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return _transform_columns(
        rows, string_columns, lambda text: parsing.missing_to_null(text, tokens)
    )


def fix_misspellings(
    rows: DataFrame, column: str, spellings: Iterable[tuple[str, str]]
) -> DataFrame:
    """Correct every occurrence of each misspelling in the column, using case-sensitive substring replacement."""
    text = F.col(column)
    for misspelling, correction in spellings:
        text = F.replace(text, F.lit(misspelling), F.lit(correction))
    return rows.withColumn(column, text)


def parse_keyed_amounts(
    rows: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, strict: bool = False
) -> DataFrame:
    """Parse raw amounts. Unparseable values become null or, if `strict`, fail the action that evaluates them."""

    def parse(text: Column) -> Column:
        amount = parsing.parse_keyed_amount(text)
        if strict:
            return F.coalesce(
                amount,
                F.when(~parsing.is_missing(text), _raise_parse_error("amount", text)),
            )
        return amount

    return _transform_columns(rows, columns, parse)


def parse_edited_amounts(
    rows: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Parse amounts in a cleaned ledger that may have been manually edited. Numeric columns are unchanged."""
    string_columns = [
        name for name, dtype in rows.dtypes if name in columns and dtype == "string"
    ]
    return _transform_columns(rows, string_columns, parsing.parse_amount)


def detect_date_pattern(rows: DataFrame, column: str = "date") -> str | None:
    """Return the pattern in `DATE_PATTERNS` that parses the most values in the column. Ties go to the earlier one."""
    counts = rows.agg(
        *(
            F.count(parsing.parse_date(F.col(column), pattern))
            for pattern in DATE_PATTERNS
        )
    ).first()
    return DATE_PATTERNS[counts.index(max(counts))]


def parse_dates(
    rows: DataFrame,
    column: str = "date",
    pattern: str | None = None,
    order: str = "line_no",
) -> DataFrame:
    """Parse dates. Unparseable values become null.

    Inferring the pattern, with `BY_MOST_DATES` or with `BY_FIRST_DATE` in the given `order`, costs an extra pass.
    """
    if pattern == BY_FIRST_DATE:
        date_format = date_formats.detect_format(rows, column, order)
        return _transform_columns(
            rows,
            [column],
            lambda text: date_formats.parse_date_with_format(text, date_format),
        )
    if pattern == BY_MOST_DATES:
        pattern = detect_date_pattern(rows, column)
    return _transform_columns(
        rows, [column], lambda text: parsing.parse_date(text, pattern)
    )


def parse_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbers and truncate them to integers. Unparseable values become null."""
    return _transform_columns(rows, columns, parsing.parse_count)


def cast_flags(
    rows: DataFrame, columns: Sequence[str] = FLAG_COLUMNS, strict: bool = False
) -> DataFrame:
    """Parse flags. Missing or unparseable values become null or, if `strict`, fail the action that evaluates them."""

    def parse(text: Column) -> Column:
        flag = parsing.parse_flag(text)
        return F.coalesce(flag, _raise_parse_error("flag", text)) if strict else flag

    return _transform_columns(rows, columns, parse)


def normalize_labels(
    rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Trim and title-case labels. A blank label becomes an empty string, not null."""
    return _transform_columns(rows, columns, tidy_label)


def fill_nulls(rows: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls using a column-to-value mapping. Unlike `fillna`, this accepts dates and None."""
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def derive_location(rows: DataFrame) -> DataFrame:
    """Add `location` by concatenating region and country. It is null if either input is null."""
    return rows.withColumn("location", F.concat("region", F.lit(", "), "country"))


def abs_amounts(
    rows: DataFrame, columns: Sequence[str] = UNSIGNED_AMOUNT_COLUMNS
) -> DataFrame:
    """Take the absolute value of amounts that must be non-negative."""
    return _transform_columns(rows, columns, F.abs)


def format_amounts(
    rows: DataFrame,
    columns: Sequence[str] = AMOUNT_COLUMNS,
    group_mark: str = " ",
    decimal_mark: str = ",",
) -> DataFrame:
    """Format amounts for display, by default as `1 234,50`."""
    return _transform_columns(
        rows, columns, lambda amount: format_amount(amount, group_mark, decimal_mark)
    )
