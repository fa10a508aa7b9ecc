"""Vectorized word tokenization and n-gram hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# 2^64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of a batch of texts, as `codes` into `vocabulary`. Text i starts at `offsets[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them. A null text has no words."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))


def extract_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    tokens = split_words(texts)
    runs = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+")
    )
    counts = runs.counts[tokens.codes]
    codes = runs.codes[concat_ranges(runs.offsets[tokens.codes], counts)]
    return TokenizedTexts(
        runs.vocabulary, codes, lengths_to_offsets(counts)[tokens.offsets]
    )


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def join_words(
    words: TokenizedTexts, positions: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Join the words at `positions`, in order, into space-separated texts of `counts` words each."""
    selected = words.vocabulary.take(words.codes[positions])
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(counts), selected),
        pa.scalar(" ", selected.type),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute 64-bit values uniformly."""
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix_hashes(combined)


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and start position of every window of `width` elements that fits within a segment."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return parent_indices(window_counts), concat_ranges(offsets[:-1], window_counts)
