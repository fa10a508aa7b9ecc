"""Encode texts as token ids with a `tokenizers` vocabulary."""

from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.words import split_words

TOKEN_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
# A letter that normalization never changes or combines with adjacent characters.
_WORD_SEPARATOR = "ǁ"
_TRAILING_PUNCTUATION_PATTERN = "[A-Za-zß-öø-ÿа-я][.,;:!?]$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, which is serialized with each task, and its end-of-document token id.

    Set `by_word` only if the tokenizer drops whitespace and passes each run of letters to its model as a single
    pre-token. Each task then caches token ids per word, which gives identical output several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Load the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Per-task tokenizer wrapper with a word-level cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        ids, offsets = (self._by_word if self._vocabulary.by_word else self._by_text)(
            texts.fill_null("")
        )
        return (
            np.insert(ids, offsets[1:], self._vocabulary.end_id),
            np.diff(offsets) + 1,
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        distinct = words.vocabulary.cast(pa.large_string())
        ends_in_punct = pc.match_substring_regex(
            distinct, _TRAILING_PUNCTUATION_PATTERN
        )
        stripped = pc.if_else(
            ends_in_punct, pc.utf8_slice_codeunits(distinct, 0, -1), distinct
        )
        ids = self._look_up(
            pa.concat_arrays(
                [
                    stripped,
                    pc.if_else(
                        ends_in_punct, pc.utf8_slice_codeunits(distinct, -1), ""
                    ),
                ]
            )
        )
        ids = pc.binary_join_element_wise(
            ids[: len(stripped)], ids[len(stripped) :], pa.scalar(b"", ids.type)
        )
        _, offsets, ids = ids.take(words.codes).buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(words.codes) + 1)[words.offsets]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_DTYPE, offsets[-1]), offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, calling the tokenizer only for cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._ids = self._words[:0], self._ids[:0]
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        uncached = encoded.dictionary[num_cached:]
        is_alpha = pc.utf8_is_alpha(uncached).to_numpy(zero_copy_only=False)
        uncached = uncached.to_numpy(zero_copy_only=False)
        ids = np.empty(len(uncached), object)
        for mask, encode in (
            (is_alpha, self._encode_runs),
            (~is_alpha, self._encode_words),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                ids[batch_indices] = encode(uncached[batch_indices].tolist())
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, pa.array(ids, self._ids.type)]
        )
        return self._ids.take(encoded.indices[num_cached:])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return _split_token_bytes(
            encoded.ids, np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        )

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        """Encode letter runs, preprocessing them as one string because doing so per word costs more than encoding."""
        (joined, *rest), (separator,) = self._prepare(
            _WORD_SEPARATOR.join(runs)
        ), self._prepare(_WORD_SEPARATOR)
        if rest or len(pre_tokens := joined.split(separator)) != len(runs):
            return self._encode_words(runs)
        tokens = list(map(self._tokenizer.model.tokenize, pre_tokens))
        return _split_token_bytes(
            [token.id for run_tokens in tokens for token in run_tokens],
            lengths_to_offsets(list(map(len, tokens))),
        )

    def _prepare(self, text: str) -> list[str]:
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _split_token_bytes(ids: list[int], offsets: np.ndarray) -> list[bytes]:
    packed = np.array(ids, TOKEN_DTYPE).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((offsets * TOKEN_DTYPE.itemsize).tolist())
    ]
