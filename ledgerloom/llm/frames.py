"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import setting
from ledgerloom.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BITMAP_WORDS = 2**19


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes a write's shuffle files as soon as the write finishes."""
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def stage_and_release(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Stage a DataFrame and delete its shuffle files immediately instead of waiting for garbage collection.

    This limits a job's peak disk usage to that of its largest step rather than the sum of all steps.
    """
    with shuffle_cleanup(rows.sparkSession):
        return stage(rows, label, compression)


def prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose join key is not in `keys_df`, to avoid shuffling their text in a later join.

    Broadcasts a bitmap of key hashes, capped at `_BITMAP_WORDS` rows regardless of the number of keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def nest_input_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_cols` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_input_columns(
    nested_df: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Restore the input columns from `row` and append `result_cols`, replacing any input column with the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(
        *(
            input_cols
            | {name: column.alias(name) for name, column in result_cols.items()}
        ).values()
    )
