"""Raw ledger cleaning: parse, reject invalid rows, impute, deduplicate and correct signs, in that order.

The order matters. Imputation values are computed from all valid rows, including duplicates that are
later dropped and negative amounts whose signs are later removed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import MISSING_TOKENS, is_missing
from ledgerloom.ledger import repairs
from ledgerloom.ledger.fills import FillValues, compute_fill_values
from ledgerloom.ledger.schema import (
    AMOUNT_COLUMNS,
    ANONYMOUS,
    FLAG_COLUMNS,
    REGION_CORRECTIONS,
)
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.screening import REJECT_REASONS_COLUMN, with_reasons
from ledgerloom.operators.sizing import ensure_parallelism
from ledgerloom.session import limit_codegen_method_size
from ledgerloom.sources.csv_files import FAULTY_RECORD, RECORD_FAULT, RECORD_FAULTS
from ledgerloom.sources.scratch import SECTION_COLUMN, stage

RAW_VALUES = "_as_keyed"
IS_VALID = "_is_readable"


@dataclass(frozen=True)
class CleaningRules:
    """Per-ledger cleaning configuration.

    `date_pattern` defaults to year-month-day. `auto` uses the most common format; `first` uses that of the first date.
    """

    region_spellings: tuple[tuple[str, str], ...] = REGION_CORRECTIONS
    unknown_customer: str = ANONYMOUS
    date_pattern: str | None = None


DEFAULT_RULES = CleaningRules()


class ValidationCheck(NamedTuple):
    """A failure condition for a raw value. Fatal failures reject the row; others set the value to null."""

    column: str
    problem: str
    fatal: bool
    holds: Column


class CleaningResult(NamedTuple):
    """The cleaned ledger and the rejected rows, with their raw values and rejection reasons."""

    cleaned: DataFrame
    rejected: DataFrame


def original_value(column: str) -> Column:
    """Return a column's raw value from the output of `parse_and_validate`."""
    return F.col(RAW_VALUES)[column]


def _is_unparseable(column: str) -> Column:
    return F.isnull(column) & ~is_missing(original_value(column))


def build_validation_checks() -> list[ValidationCheck]:
    """Build all field-level checks as conditions over the output of `parse_and_validate`."""
    return [
        *(
            ValidationCheck(name, "bad_amount", True, _is_unparseable(name))
            for name in AMOUNT_COLUMNS
        ),
        *(
            ValidationCheck(
                name, "missing_flag", True, is_missing(original_value(name))
            )
            for name in FLAG_COLUMNS
        ),
        *(
            ValidationCheck(name, "bad_flag", True, _is_unparseable(name))
            for name in FLAG_COLUMNS
        ),
        ValidationCheck("date", "bad_date", False, _is_unparseable("date")),
        ValidationCheck(
            "orders_count", "bad_count", False, _is_unparseable("orders_count")
        ),
    ]


def parse_and_validate(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse and normalize each row, preserving its original values in `RAW_VALUES` and adding an `IS_VALID` flag."""
    reject_conditions = [
        *map(_is_unparseable, AMOUNT_COLUMNS),
        *map(F.isnull, FLAG_COLUMNS),
        *_record_error_conditions(raw_df).values(),
    ]
    return (
        ensure_parallelism(raw_df, "line_no")
        .withColumn(RAW_VALUES, F.struct("*"))
        .transform(repairs.parse_keyed_amounts)
        .transform(repairs.parse_dates, pattern=rules.date_pattern)
        .transform(repairs.cast_flags)
        .transform(repairs.parse_counts, ["orders_count"])
        .transform(repairs.clear_missing_tokens)
        .transform(repairs.fix_misspellings, "region", rules.region_spellings)
        .transform(repairs.fill_nulls, {"customer_id": rules.unknown_customer})
        .transform(repairs.normalize_labels)
        .withColumn(IS_VALID, ~reduce(or_, reject_conditions))
        .drop(RECORD_FAULT, FAULTY_RECORD)
    )


def _record_error_conditions(raw_df: DataFrame) -> dict[str, Column]:
    return {
        error: original_value(RECORD_FAULT).eqNullSafe(error)
        for error in RECORD_FAULTS
        if RECORD_FAULT in raw_df.columns
    }


def split_valid_and_rejected(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the typed valid rows and the raw rejected rows, parsing once and staging the two sets separately."""
    # One mostly null JSON column for rejected values adds far less overhead to valid rows than a column per field.
    rejected_json = F.when(~F.col(IS_VALID), F.to_json(RAW_VALUES))
    with limit_codegen_method_size(raw_df.sparkSession):
        parsed_df = parse_and_validate(raw_df, rules).withColumn(
            RAW_VALUES, rejected_json
        )
        parsed_df = stage(
            parsed_df.withColumnRenamed(IS_VALID, SECTION_COLUMN), "screened"
        )
    is_valid = F.col(SECTION_COLUMN)
    reject_reasons = {
        f"{check.problem}:{check.column}": check.holds
        for check in build_validation_checks()
        if check.fatal
    }
    rejected_df = (
        parsed_df.filter(~is_valid)
        .withColumn(RAW_VALUES, F.from_json(RAW_VALUES, raw_df.schema))
        .transform(with_reasons, reject_reasons | _record_error_conditions(raw_df))
        .select(f"{RAW_VALUES}.*", REJECT_REASONS_COLUMN)
        .drop(RECORD_FAULT)
    )
    return parsed_df.filter(is_valid).drop(RAW_VALUES, SECTION_COLUMN), rejected_df


def deduplicate_transactions(ledger_df: DataFrame) -> DataFrame:
    """Keep the first row per transaction ID by `line_no`. Rows with a null ID count as one transaction."""
    return keep_first(ledger_df, ["transaction_id"], ["line_no"])


def clean(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fill_values: FillValues | None = None,
) -> CleaningResult:
    """Clean a raw ledger whose `line_no` gives the arrival order. Unknown columns pass through.

    Missing values are imputed from the ledger itself unless `fill_values` is provided.
    """
    valid_df, rejected_df = split_valid_and_rejected(raw_df, rules)
    cleaned_df = (
        deduplicate_transactions(valid_df)
        .transform(
            repairs.fill_nulls,
            compute_fill_values(valid_df) if fill_values is None else fill_values,
        )
        .transform(repairs.derive_location)
        .transform(repairs.abs_amounts)
    )
    return CleaningResult(cleaned_df, rejected_df)


def type_handover(
    text: DataFrame,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    date_pattern: str | None = None,
    order: str = "line_no",
) -> DataFrame:
    """Parse the string columns of an already cleaned ledger. No repairs are applied; unparseable values become null."""
    return (
        text.transform(repairs.parse_edited_amounts)
        .transform(repairs.parse_dates, pattern=date_pattern, order=order)
        .transform(repairs.parse_counts, [*FLAG_COLUMNS, "orders_count"])
        .transform(repairs.clear_missing_tokens, missing_tokens)
    )
