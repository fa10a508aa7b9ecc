"""Data quality reports on a raw ledger and audits of the changes made by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import total
from ledgerloom.functions.parsing import is_missing
from ledgerloom.functions.text import strip
from ledgerloom.ledger import repairs
from ledgerloom.ledger.cleaning import (
    DEFAULT_RULES,
    IS_VALID,
    CleaningRules,
    original_value,
    build_validation_checks,
    deduplicate_transactions,
    parse_and_validate,
)
from ledgerloom.ledger.fills import FillValues, compute_fill_values
from ledgerloom.ledger.schema import (
    AMOUNT_COLUMNS,
    LABEL_COLUMNS,
    LEDGER_COLUMNS,
    RAW_COLUMNS,
    UNSIGNED_AMOUNT_COLUMNS,
)
from ledgerloom.operators.estimates import estimate_quantiles
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.medians import exact_medians
from ledgerloom.operators.screening import build_findings_array
from ledgerloom.operators.sizing import ensure_parallelism
from ledgerloom.sources.scratch import literal_table, stage


def find_invalid_values(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per value that causes its row to be rejected (`fatal`) or would be silently lost."""
    findings = build_findings_array(
        (
            check.holds,
            {
                "column_name": F.lit(check.column),
                "raw_value": original_value(check.column),
                "problem": F.lit(check.problem),
                "fatal": F.lit(check.fatal),
            },
        )
        for check in build_validation_checks()
    )
    return parse_and_validate(raw_df, rules).select("line_no", F.inline(findings))


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: missing, distinct and padded value counts, maximum length and mode."""
    counts = (
        raw_df.unpivot([], list(RAW_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count for every column so that an empty ledger still yields one row per column.
    zero_counts = literal_table(
        raw_df.sparkSession, [(name, None, 0) for name in RAW_COLUMNS], counts.schema
    )
    value, count = F.col("value"), F.col("count")
    is_present = ~is_missing(value)
    most_frequent = F.min(F.when(is_present, F.struct((-count).alias("rank"), value)))
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(value.isNotNull() & ~is_present, count)).alias("token_count"),
            total(F.when(is_present, count)).alias("present_count"),
            F.count_if(is_present).alias("distinct_count"),
            total(F.when(strip(value) != value, count)).alias("padded_count"),
            F.max(F.when(is_present, F.length(value))).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rank"]).alias("top_count"),
        )
    )


def find_duplicate_transactions(raw_df: DataFrame) -> DataFrame:
    """Return duplicate transaction ids and the columns in which their rows differ."""
    ledger = repairs.clear_missing_tokens(raw_df)
    # Find duplicates on the id column first, so that most rows skip the comparison of all columns.
    duplicate_ids = (
        ledger.groupBy("transaction_id")
        .count()
        .filter(F.col("count") > 1)
        .select("transaction_id")
    )
    versions = (
        lookup_join(
            ledger,
            stage(duplicate_ids, "repeated-ids"),
            ["transaction_id"],
            "left_semi",
            null_safe=True,
        )
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return versions.groupBy("transaction_id").agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_line"),
        F.max("last").alias("last_line"),
        F.count("*").alias("versions"),
        F.concat_ws(
            ",", *(F.when(has_conflict(name), name) for name in sorted(RAW_COLUMNS))
        ).alias("differing_columns"),
    )


def build_change_log(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per cleaned value and rule that imputed it, standardized it or changed its sign."""
    valid_df = stage(
        parse_and_validate(raw_df.select("line_no", *LEDGER_COLUMNS), rules), "screened"
    ).filter(IS_VALID)
    changes = build_findings_array(
        (
            condition,
            {
                "column_name": F.lit(column),
                "rule": F.lit(rule),
                "raw_value": original_value(column),
            },
        )
        for column, rule, condition in _build_change_conditions(
            compute_fill_values(valid_df)
        )
    )
    changes_df = valid_df.select("transaction_id", "line_no", changes.alias("changes"))
    return deduplicate_transactions(changes_df).select("line_no", F.inline("changes"))


def _build_change_conditions(fill_values: FillValues) -> list[tuple[str, str, Column]]:
    fill_rules = (
        dict.fromkeys(AMOUNT_COLUMNS, "fill_median")
        | {"date": "fill_latest"}
        | dict.fromkeys(LABEL_COLUMNS, "fill_mode")
    )
    return [
        *(
            (name, rule, F.isnull(name))
            for name, rule in fill_rules.items()
            if fill_values[name] is not None
        ),
        ("customer_id", "fill_anonymous", is_missing(original_value("customer_id"))),
        *(
            (name, "normalize_label", F.col(name) != original_value(name))
            for name in LABEL_COLUMNS
        ),
        ("region", "fix_spelling", F.col("region") != original_value("region")),
        *(
            (name, "make_absolute", F.coalesce(name, F.lit(fill_values[name])) < 0)
            for name in UNSIGNED_AMOUNT_COLUMNS
        ),
    ]


def reconcile_totals(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each amount column's raw total, the adjustment from each cleaning step, and the cleaned total."""
    parsed_df = stage(
        parse_and_validate(raw_df, rules).select(
            "line_no", "transaction_id", IS_VALID, *AMOUNT_COLUMNS
        ),
        "amounts",
    )
    medians = exact_medians(parsed_df.filter(IS_VALID), AMOUNT_COLUMNS)

    def build_transaction_totals(name: str) -> Column:
        filled = F.coalesce(name, F.lit(medians[name]))
        return F.struct(
            F.sum(name).alias("read"),
            F.sum(F.when(F.isnull(name), filled)).alias("made_up"),
            F.min_by(filled, "line_no").alias("kept"),
            (F.sum(filled) - F.min_by(filled, "line_no")).alias("dropped"),
        ).alias(name)

    def build_reconciliation(name: str) -> Column:
        valid_totals = F.when(F.col(IS_VALID), F.col(name))
        cleaned = (
            F.abs(valid_totals["kept"])
            if name in UNSIGNED_AMOUNT_COLUMNS
            else valid_totals["kept"]
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            total(F.col(name)["read"]).alias("raw_total"),
            total(F.when(~F.col(IS_VALID), F.col(name)["read"])).alias(
                "rejected_amount"
            ),
            total(valid_totals["made_up"]).alias("filled_amount"),
            total(valid_totals["dropped"]).alias("dropped_amount"),
            total(cleaned - valid_totals["kept"]).alias("sign_amount"),
            total(cleaned).alias("clean_total"),
        )

    return (
        parsed_df.groupBy("transaction_id", IS_VALID)
        .agg(*map(build_transaction_totals, AMOUNT_COLUMNS))
        .agg(F.array(*map(build_reconciliation, AMOUNT_COLUMNS)).alias("bridges"))
        .select(F.inline("bridges"))
    )


def estimate_medians(raw_df: DataFrame) -> DataFrame:
    """Estimate each amount column's median to within 0.1% rank error, in one pass and constant memory."""
    amounts = repairs.parse_keyed_amounts(ensure_parallelism(raw_df, "line_no"))
    values = amounts.unpivot([], list(AMOUNT_COLUMNS), "column_name", "amount")
    estimates = estimate_quantiles(
        values, ["column_name"], F.col("amount"), {"approx_median": 0.5}
    )
    column_names = literal_table(
        raw_df.sparkSession, zip(AMOUNT_COLUMNS), "column_name string"
    )
    return (
        column_names.join(estimates, "column_name", "left")
        .fillna(0, ["value_count"])
        .drop("greatest")
    )
