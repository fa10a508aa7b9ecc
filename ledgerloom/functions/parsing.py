"""Parsers for manually entered numbers, flags and dates. Invalid input yields null instead of an error."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens written by spreadsheets and DataFrame libraries, matched against the whole field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept `1d`, `0x1p3`, `inf`, a bare year and trailing text; these patterns do not.
_NUMERIC_LITERAL_REGEX = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BARE_NUMBER = rf"\A{_NUMERIC_LITERAL_REGEX}\z"
_PADDED_NUMBER = rf"(?U)\A\s*+({_NUMERIC_LITERAL_REGEX})\s*+\z"
_DATE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


@cache
def _build_literals(tokens: tuple[str, ...]) -> list[Column]:
    """Build token literals. Cached because each takes several JVM calls and every string column needs them all."""
    return [F.lit(token) for token in tokens]


def is_missing(text: Column) -> Column:
    """Check whether a field is null or a missing-value token."""
    return text.isNull() | text.isin(*_build_literals(MISSING_TOKENS))


def missing_to_null(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that match one of `tokens` with null."""
    return F.when(~text.isin(*_build_literals(tuple(tokens))), text) if tokens else text


def parse_number(text: Column) -> Column:
    """Parse a finite double from decimal or scientific notation."""
    trimmed = F.regexp_extract(text, _PADDED_NUMBER, 1)
    # Cast only numeric strings: try_cast creates and discards an expensive exception for each invalid value.
    number = (
        F.when(text.rlike(_BARE_NUMBER), text)
        .when(text.rlike(_PADDED_NUMBER), trimmed)
        .try_cast("double")
    )
    return F.when((number > -math.inf) & (number < math.inf), number)


def parse_amount(text: Column) -> Column:
    """Parse an amount with space-separated thousands and a decimal comma or point: `1 234,50` becomes 1234.5."""
    return parse_number(F.replace(F.replace(text, F.lit(" ")), F.lit(","), F.lit(".")))


def parse_keyed_amount(text: Column) -> Column:
    """Parse a raw ledger amount, which may have a spurious `NA ` prefix."""
    return parse_amount(F.replace(text, F.lit("NA ")))


def parse_count(text: Column) -> Column:
    """Parse a number and truncate it to a 32-bit integer."""
    return parse_number(text).try_cast("int")


def parse_flag(text: Column) -> Column:
    """Parse an integer flag, mapping case-insensitive `true` and `false` to 1 and 0."""
    boolean_flag = F.when(text.rlike(r"(?i)\Atrue\z"), 1).when(
        text.rlike(r"(?i)\Afalse\z"), 0
    )
    return F.coalesce(parse_count(text), boolean_flag)


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date using a Spark datetime pattern, defaulting to year-month-day with optional zero padding."""
    if pattern:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_DATE_REGEX), text.try_cast("date"))
