"""Seeded, size-bounded sampling for model fitting. Samples are hash-based and independent of row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import stage

# Prefilter rows to this multiple of the sample size to bound the cost of the sort.
_OVERSAMPLING_FACTOR = 2


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2.0**53


def sample_rows(
    df: DataFrame, key_col: str, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most `sample_size` of the input's `total_rows` rows by hashing the unique `key_col`."""
    return (
        df.filter(
            uniform_hash(seed, key_col) * total_rows
            < _OVERSAMPLING_FACTOR * sample_size
        )
        .orderBy(uniform_hash(seed, key_col))
        .limit(sample_size)
    )


def sample_texts(labelled_df: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    """Return a stratified sample of distinct (`label`, `text`) rows, splitting the `max_bytes` budget evenly across labels.

    Rows with a null in either column are dropped. Texts that exceed the per-label budget are dropped, not truncated.
    """
    texts_df = (
        labelled_df.select("label", "text")
        .dropna()
        .withColumn("bytes", F.octet_length("text") + 1)
    )
    label_sizes_df = stage(
        texts_df.groupBy("label").agg(F.sum("bytes").alias("total")), "label-sizes"
    )
    bytes_per_label = max_bytes // max(label_sizes_df.count(), 1)
    label_window = Window.partitionBy("label").orderBy(uniform_hash(seed, "text"))
    return (
        lookup_join(
            texts_df.filter(F.col("bytes") <= bytes_per_label),
            label_sizes_df,
            ["label"],
        )
        .filter(
            uniform_hash(seed, "text") * F.col("total")
            < _OVERSAMPLING_FACTOR * bytes_per_label
        )
        .distinct()
        .withColumn("used", F.sum("bytes").over(label_window))
        .filter(F.col("used") <= bytes_per_label)
        .select("label", "text")
    )
