"""Validate embeddings and convert them to matrices within tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.sampling import sample_rows

# Approximate number of vectors on each side of a tile.
TILE_VECTORS = 1024


def select_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null `vec_id` and a valid `embedding`.

    Drops null, empty and zero vectors, vectors with a null or non-finite component, and vectors whose length
    is not `dimension`. `dimension` defaults to the most frequent length, with ties going to the larger one.
    """
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    vectors = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    if dimension is None:
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dimension = length_counts.agg(
            F.zeroifnull(F.max(F.struct("count", "length"))["length"])
        ).first()[0]
    return vectors.filter(F.size("vector") == dimension)


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 matrix rows, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity of each row pair. Unlike a matrix product, rounding is independent of position."""
    similarities = np.empty(len(left_indices))
    for start in range(0, len(similarities), TILE_VECTORS):
        batch = slice(start, start + TILE_VECTORS)
        a = left[left_indices[batch]]
        b = right[right_indices[batch]]
        similarities[batch] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    return similarities


def sample_vectors(
    vectors: DataFrame, total_rows: int, sample_size: int, seed: int
) -> pa.RecordBatch:
    """Sample up to `sample_size` rows of `id` and `vector` in an order set by `seed`. The input must not be empty."""
    keyed = vectors.select("id", "vector", F.xxhash64("id", "vector").alias("key"))
    return pa.concat_batches(
        sample_rows(keyed, "key", total_rows, sample_size, seed)
        .drop("key")
        .toArrow()
        .to_batches()
    )
