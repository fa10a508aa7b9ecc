"""Table-wide statistics used to impute missing values: amount medians, the latest date and label modes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.ledger.schema import AMOUNT_COLUMNS, LABEL_COLUMNS
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.medians import exact_medians
from ledgerloom.operators.sizing import coalesce_if_small
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import literal_table, scratch_scope, stage

FillValues = Mapping[str, float | date | str | None]

FILLED_COLUMNS = (*AMOUNT_COLUMNS, "date", *LABEL_COLUMNS)
_FILL_TABLE_SCHEMA = "column_name string, fill_number double, fill_text string, value_count bigint, missing_count bigint"


def get_latest_dates(
    df: DataFrame, columns: Sequence[str] = ("date",)
) -> dict[str, date | None]:
    """Return the latest date in each column."""
    return df.agg(*(F.max(name).alias(name) for name in columns)).first().asDict()


def compute_modes(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: Column | int = 1
) -> dict[str, str | None]:
    """Return each column's mode, counting each row `weight` times and breaking ties by the smallest value.

    Uses a grouped aggregation because Spark's `mode` gathers all distinct values in a single task.
    """
    labels = (
        df.withColumn("_weight", F.lit(weight))
        .unpivot("_weight", list(columns), "column", "label")
        .dropna()
    )
    counts = labels.groupBy("column", "label").agg(F.sum("_weight").alias("count"))
    modes = keep_first(counts, ["column"], [F.desc("count"), "label"]).select(
        "column", "label"
    )
    return dict.fromkeys(columns) | dict(modes.collect())


@scratch_scope()
def _compute_date_and_label_fills(ledger: DataFrame) -> FillValues:
    """Compute the latest date and label modes in one scan by pre-aggregating per label combination."""
    label_stats = ledger.groupBy(*LABEL_COLUMNS).agg(
        F.count("*").alias("rows"), F.max("date").alias("date")
    )
    label_stats = coalesce_if_small(stage(label_stats, "label-tally"))
    return get_latest_dates(label_stats) | compute_modes(
        label_stats, weight=F.col("rows")
    )


def compute_fill_values(ledger: DataFrame) -> FillValues:
    """Compute the nine fill values of a typed ledger. A column with no non-null values maps to None."""
    medians, date_and_label_fills = run_concurrently(
        ledger.sparkSession,
        lambda: exact_medians(ledger, AMOUNT_COLUMNS),
        lambda: _compute_date_and_label_fills(ledger),
    )
    return medians | date_and_label_fills


def build_fill_value_table(ledger: DataFrame) -> DataFrame:
    """Build a table of fill values to persist, with each column's non-null and null counts."""
    values, counts = run_concurrently(
        ledger.sparkSession,
        lambda: compute_fill_values(ledger),
        ledger.agg(
            F.count("*").alias("rows"),
            *(F.count(name).alias(name) for name in FILLED_COLUMNS)
        ).first,
    )

    def build_row(name: str) -> tuple:
        value = values[name]
        number, text = (
            (value, None)
            if name in AMOUNT_COLUMNS or value is None
            else (None, str(value))
        )
        return name, number, text, counts[name], counts["rows"] - counts[name]

    return literal_table(
        ledger.sparkSession, map(build_row, FILLED_COLUMNS), _FILL_TABLE_SCHEMA
    ).coalesce(1)


def load_fill_values(table: DataFrame) -> FillValues:
    """Load fill values from the output of `build_fill_value_table`, to clean later ledgers consistently."""
    values = {
        row.column_name: (
            row.fill_number if row.column_name in AMOUNT_COLUMNS else row.fill_text
        )
        for row in table.collect()
    }
    return values | {"date": values["date"] and date.fromisoformat(values["date"])}
