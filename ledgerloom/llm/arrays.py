"""NumPy and Arrow helpers for the work inside tasks. Ragged data is a flat array and the offsets of its parts."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times the size of their text, so this sets a task's memory.
CHUNK_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths begin when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The indices at which any of the keys takes a new value."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch of texts into slices of about `CHUNK_BYTES`. No text is split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, stop in pairwise(
        [*find_run_starts(offsets[:-1] // CHUNK_BYTES), len(texts)]
    ):
        yield slice(start, stop)


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches whose `text` column holds about `CHUNK_BYTES`."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """One batch per group, from rows that arrive sorted by these integer keys."""

    def runs():
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*find_run_starts(*columns), len(batch)]):
                yield [column[start] for column in columns], batch[start:stop]

    for _, parts in groupby(runs(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])


def lowest_reachable(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted ids that these links touch, and for each the lowest id connected to it.

    That is one row per id, and connects exactly what the links do, however many they are.
    """
    ids, ends = np.unique(np.concatenate((one, other)), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(root, above := root[root]):
            root = above
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    return ids, ids[root]
