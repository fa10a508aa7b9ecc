"""Date parsing that infers the format from a ledger's first date, so no explicit pattern is required.

Using one format per ledger prevents `03/04/2025` from being parsed as March in one row and April in the next.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import is_missing, missing_to_null
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import stage

MIXED = "mixed"

_YEAR = "(?<Y>(?!0000)[0-9]{4})"
_MONTH = "(?<M>[0-9]{1,2})"
_DAY = "(?<D>[0-9]{1,2})"
_OPTIONAL_TIME_REGEX = "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
# Supported formats in priority order, each mapped to the regex for its date part.
FORMATS = {
    "Y-M-D": f"{_YEAR}-{_MONTH}-{_DAY}",
    "Y/M/D": f"{_YEAR}/{_MONTH}/{_DAY}",
    "M/D/Y": f"{_MONTH}/{_DAY}/{_YEAR}",
    "D/M/Y": f"{_DAY}/{_MONTH}/{_YEAR}",
    "YMD": _YEAR + "(?<M>[0-9]{2})(?<D>[0-9]{2})",
}


def parse_date_with_format(text: Column, date_format: str | None) -> Column:
    """Parse a valid date that fully matches one of `FORMATS`. For `MIXED` or None, try each format in order."""
    if date_format in (MIXED, None):
        return F.coalesce(*(parse_date_with_format(text, name) for name in FORMATS))
    anchored_regex = rf"\A{FORMATS[date_format]}{_OPTIONAL_TIME_REGEX}\z"
    return F.when(
        text.rlike(anchored_regex),
        F.regexp_replace(text, anchored_regex, "${Y}-${M}-${D}").try_cast("date"),
    )


def _first_date_format(text: Column, order: str) -> Column:
    """Aggregate to the first format that parses the first non-missing date: `MIXED` if none does, null if no dates."""
    first_date = F.min_by(text, F.when(~is_missing(text), F.col(order)))
    format_matches = (
        F.when(parse_date_with_format(first_date, name).isNotNull(), name)
        for name in FORMATS
    )
    return F.coalesce(*format_matches, F.when(first_date.isNotNull(), MIXED)).alias(
        "date_format"
    )


def detect_format(
    ledger_df: DataFrame, column: str = "date", order: str = "line_no"
) -> str | None:
    """Detect a ledger's date format in a single scan of its date and ordering columns."""
    return ledger_df.agg(_first_date_format(F.col(column), order)).first().date_format


def parse_ledger_dates(ledger_df: DataFrame) -> DataFrame:
    """Return each record's `position`, `raw_date`, `date_format` and parsed `date` without shuffling the records."""
    date_format = detect_format(ledger_df)
    raw_date = F.col("date")
    return ledger_df.select(
        F.col("line_no").alias("position"),
        missing_to_null(raw_date).alias("raw_date"),
        F.lit(date_format).cast("string").alias("date_format"),
        parse_date_with_format(raw_date, date_format).alias("date"),
    )


def parse_upload_dates(records_df: DataFrame) -> DataFrame:
    """Parse dates like `parse_ledger_dates` across multiple uploads, detecting the format per `file_id`."""
    raw_date = F.col("date")
    formats_df = stage(
        records_df.groupBy("file_id").agg(_first_date_format(raw_date, "record_no")),
        "date-formats",
    )
    parse_exprs = (
        F.when(F.col("date_format") == name, parse_date_with_format(raw_date, name))
        for name in (*FORMATS, MIXED)
    )
    return lookup_join(records_df, formats_df, ["file_id"]).select(
        "file_id",
        F.col("record_no").cast("bigint").alias("position"),
        missing_to_null(raw_date).alias("raw_date"),
        "date_format",
        F.coalesce(*parse_exprs).alias("date"),
    )
