"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. A window is toxic when the first
compresses it better than the second by a calibrated margin. A document is toxic when the fraction of toxic
windows in any span reaches a calibrated threshold.

Most words in a toxic document are non-toxic, so dictionaries trained on whole documents differ mostly by noise.
In a long window, that noise outweighs the few bytes saved on a toxic word. The toxic dictionary is therefore
trained only on discriminative words, and each window is a single word.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import parent_indices, iter_text_slices
from ledgerloom.llm.frames import unnest_input_columns, nest_input_columns
from ledgerloom.llm.sampling import sample_rows, sample_texts
from ledgerloom.llm.words import (
    TokenizedTexts,
    join_words,
    extract_letter_words,
    rolling_hashes,
)
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.scratch import scratch_scope, stage

# Minimum ratio of toxic to non-toxic frequency for a word or window to indicate toxicity.
_MIN_LIFT = 6
# Minimum log-likelihood ratio for that difference to count as significant.
_MIN_EVIDENCE = 11
# Suffix and stem length limits, in letters. Stemming pools the counts of inflected forms.
_LONGEST_ENDING, _SHORTEST_STEM = 3, 3
# Zstandard does not search for matches in the last bytes of its input or dictionary.
_PADDING = bytes(24)
_TOXIC_DICTIONARY_BYTES = 2048
_ORDINARY_DICTIONARY_BYTES = 16_384
_TRAINER_SAMPLE_BYTES = 256
# Smoothing term added to each span's length, so that one word cannot dominate the score of a very short text.
_PRIOR_WINDOWS = 30

Measure = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic (`ordinary`) compression dictionaries and their calibrated thresholds.

    A window that the toxic dictionary compresses to n bytes is toxic if that saves at least `margins[n]` bytes.
    A text scores 0.5 when the highest toxic fraction in any span of `stretch` windows equals `threshold`.
    """

    toxic: bytes = b""
    ordinary: bytes = b""
    margins: tuple[float, ...] = ()
    threshold: float = 1.0
    stretch: int = 400

    def measure(self) -> Measure:
        """Build a function returning each distinct word's compressed size and bytes saved with the toxic dictionary."""
        compress_toxic = _build_compressor(self.toxic)
        compress_nontoxic = _build_compressor(self.ordinary)

        @lru_cache(maxsize=2**18)
        def compressed_sizes(word: str) -> tuple[int, int]:
            window = f" {word} ".encode() + _PADDING
            return len(compress_toxic(window)), len(compress_nontoxic(window))

        def measure(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
            toxic_sizes, nontoxic_sizes = (
                np.array([compressed_sizes(word) for word in words.distinct()], int)
                .reshape(-1, 2)
                .T
            )
            return toxic_sizes, nontoxic_sizes - toxic_sizes

        return measure

    def worst_shares(self, words: TokenizedTexts, measure: Measure) -> np.ndarray:
        """Return the maximum smoothed fraction of toxic windows in any span of each text."""
        sizes, bytes_saved = measure(words)
        is_toxic = (
            bytes_saved
            >= np.array([*self.margins, np.inf])[np.minimum(sizes, len(self.margins))]
        )
        toxic_positions = np.flatnonzero(is_toxic[words.codes])
        text_indices = np.searchsorted(words.offsets, toxic_positions, "right") - 1
        span_ends = np.minimum(
            toxic_positions + self.stretch, words.offsets[text_indices + 1]
        )
        max_counts = np.zeros(len(words.counts))
        np.maximum.at(
            max_counts,
            text_indices,
            np.searchsorted(toxic_positions, span_ends)
            - np.arange(len(toxic_positions)),
        )
        return max_counts / (np.minimum(words.counts, self.stretch) + _PRIOR_WINDOWS)

    def score(self, text: Column | str) -> Column:
        """Return the toxicity score of the full text, from 0 to 1."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            measure = self.measure()
            for texts in batches:
                fractions = [
                    self.worst_shares(extract_letter_words(texts[rows]), measure)
                    for rows in iter_text_slices(texts)
                ]
                odds = (np.concatenate(fractions) / self.threshold) ** 2
                yield pa.array(odds / (1 + odds))

        return toxicity(text)


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=64,
        dict_size=len(dictionary),
        min_match=5,
        search_log=6,
        write_dict_id=False,
    )
    padded_dictionary = zstandard.ZstdCompressionDict(
        dictionary + b"\1" * len(_PADDING)
    )
    return zstandard.ZstdCompressor(
        dict_data=padded_dictionary, compression_params=params
    ).compress


@scratch_scope()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    sample_bytes: int = 2**23,
    seed: int = 0,
) -> ToxicityModel:
    """Fit dictionaries and thresholds on a sample of the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    The sample is limited to `rows_per_class` labels per class and `sample_bytes` of text. Null ids, labels and
    texts are ignored, duplicates count once, and conflicting labels resolve to toxic. If either class has no
    examples, the model scores every text 0.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    ).dropna()
    labels = stage(
        labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
    )
    class_counts = dict(labels.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    sampled_labels = union_all(
        sample_rows(
            labels.filter(F.col("label") == label),
            "doc_id",
            class_count,
            rows_per_class,
            seed,
        )
        for label, class_count in class_counts.items()
    )
    labelled = stage(
        documents.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        "labelled",
    )
    sample = sample_texts(labelled, sample_bytes, seed).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    is_toxic = sample["label"].to_numpy()
    return _fit_model(
        extract_letter_words(sample["text"].combine_chunks()),
        is_toxic,
        class_counts[False] / class_counts[True],
    )


def _fit_model(
    words: TokenizedTexts, is_toxic: np.ndarray, nontoxic_to_toxic_ratio: float
) -> ToxicityModel:
    in_toxic_doc = np.repeat(is_toxic, words.counts)
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return ToxicityModel()
    toxic_mask = _deduplicate_by_context(words, in_toxic_doc)
    nontoxic_mask = _deduplicate_by_context(words, ~in_toxic_doc)
    # Each word's relative frequency in toxic text minus `_MIN_LIFT` times its relative frequency in non-toxic text.
    excess_freq = np.bincount(
        words.codes,
        toxic_mask / toxic_mask.sum() - _MIN_LIFT * nontoxic_mask / nontoxic_mask.sum(),
    )
    is_discriminative = _toxic_word_mask(words, toxic_mask, nontoxic_mask) & (
        excess_freq > 0
    )
    toxic_dictionary = _train_dictionary(
        words, toxic_mask & is_discriminative[words.codes], _TOXIC_DICTIONARY_BYTES
    )
    # The trainer keeps only frequent segments, so append every discriminative word to the dictionary.
    toxic_dictionary += (
        f" {' '.join(words.vocabulary.filter(is_discriminative).to_pylist())} ".encode()
    )
    model = ToxicityModel(
        toxic_dictionary,
        _train_dictionary(words, nontoxic_mask, _ORDINARY_DICTIONARY_BYTES),
    )
    measure = model.measure()
    model = replace(model, margins=_calibrate_margins(*measure(words), excess_freq))
    fractions = model.worst_shares(words, measure)
    return replace(
        model,
        threshold=_calibrate_threshold(
            fractions[is_toxic], fractions[~is_toxic], nontoxic_to_toxic_ratio
        ),
    )


def _deduplicate_by_context(words: TokenizedTexts, mask: np.ndarray) -> np.ndarray:
    """Restrict `mask` to each word's first occurrence per trigram context, so near-duplicates do not inflate counts."""
    positions = np.flatnonzero(mask)
    context_hashes = rolling_hashes(np.pad(words.hashes(), 1), 3)
    is_first = np.zeros_like(mask)
    is_first[positions[np.unique(context_hashes[positions], return_index=True)[1]]] = (
        True
    )
    return is_first


def _candidate_stems(word: str) -> list[str]:
    return [
        f"{word} ",
        *(
            word[:end]
            for end in range(
                max(len(word) - _LONGEST_ENDING, _SHORTEST_STEM), len(word)
            )
        ),
    ]


def _toxic_word_mask(
    words: TokenizedTexts, toxic_mask: np.ndarray, nontoxic_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the distinct words with a stem that is significantly overrepresented in toxic documents."""
    vocabulary = words.distinct()
    toxic_counts = Counter()
    nontoxic_counts = Counter()
    doc_word_keys = parent_indices(words.counts) * len(vocabulary) + words.codes
    for stems, mask in ((toxic_counts, toxic_mask), (nontoxic_counts, nontoxic_mask)):
        for code, doc_count in Counter(
            (np.unique(doc_word_keys[mask]) % len(vocabulary)).tolist()
        ).items():
            for stem in _candidate_stems(vocabulary[code]):
                stems[stem] += doc_count
    toxic_prior = toxic_counts.total() / (
        toxic_counts.total() + nontoxic_counts.total()
    )

    def is_discriminative(n_toxic: int, n_nontoxic: int) -> bool:
        class_stats = ((n_toxic, toxic_prior), (n_nontoxic, 1 - toxic_prior))
        log_likelihood_ratio = sum(
            count * log(count / (n_toxic + n_nontoxic) / prior)
            for count, prior in class_stats
            if count
        )
        return (
            log_likelihood_ratio >= _MIN_EVIDENCE
            and n_toxic / toxic_prior >= _MIN_LIFT * n_nontoxic / (1 - toxic_prior)
        )

    stems = {
        stem
        for stem, n_toxic in toxic_counts.items()
        if n_toxic > 1 and is_discriminative(n_toxic, nontoxic_counts[stem])
    }
    return np.array(
        [not stems.isdisjoint(_candidate_stems(word)) for word in vocabulary]
    )


def _train_dictionary(words: TokenizedTexts, mask: np.ndarray, dict_size: int) -> bytes:
    """Train a zstandard dictionary on the words selected by `mask`. Short input is returned as a raw dictionary."""
    text = f" {join_words(words, mask, [mask.sum()])[0]} ".encode()
    if len(text) <= max(dict_size, 16 * _TRAINER_SAMPLE_BYTES):
        return text
    samples = [
        text[start : start + _TRAINER_SAMPLE_BYTES]
        for start in range(0, len(text), _TRAINER_SAMPLE_BYTES)
    ]
    return zstandard.train_dictionary(dict_size, samples, k=64, d=6).as_bytes()


def _calibrate_margins(
    sizes: np.ndarray, bytes_saved: np.ndarray, excess_freq: np.ndarray
) -> tuple[float, ...]:
    """Return, per compressed size, the bytes-saved cutoff at which flagged windows have a lift above `_MIN_LIFT`."""
    margins = np.full(sizes[bytes_saved > 0].max(initial=0) + 1, np.inf)
    for size in np.unique(sizes[bytes_saved > 0]):
        is_candidate = (sizes == size) & (bytes_saved > 0)
        cumulative_excess = np.bincount(
            bytes_saved[is_candidate], excess_freq[is_candidate]
        )[::-1].cumsum()
        if cumulative_excess.max() > 0:
            margins[size] = len(cumulative_excess) - 1 - cumulative_excess.argmax()
    return tuple(margins.tolist())


def _calibrate_threshold(
    toxic_scores: np.ndarray,
    nontoxic_scores: np.ndarray,
    nontoxic_to_toxic_ratio: float,
) -> float:
    """Return the toxic-fraction threshold that minimizes misclassifications at the class ratio of the full label set."""
    scores = np.unique(np.concatenate(([0, 1], toxic_scores, nontoxic_scores)))
    thresholds = (scores[1:] + scores[:-1]) / 2
    false_negative_rate = np.searchsorted(np.sort(toxic_scores), thresholds) / len(
        toxic_scores
    )
    false_positive_rate = 1 - np.searchsorted(
        np.sort(nontoxic_scores), thresholds
    ) / len(nontoxic_scores)
    return float(
        thresholds[
            np.argmin(
                false_negative_rate + nontoxic_to_toxic_ratio * false_positive_rate
            )
        ]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` for each `text` and a `predicted` label, which is 1 when the score is at least 0.5.

    Runs in one scan with no shuffle. Text that is null, empty or has no letters scores 0. A long text gets the
    score of its most toxic span, regardless of position. Rows are scored independently, including duplicates,
    and empty input gives empty output. Other columns are preserved unless they share a name with an output column.
    """
    score = F.col("score")
    return unnest_input_columns(
        nest_input_columns(documents, score=model.score("text")),
        {"score": score, "predicted": (score >= 0.5).cast("int")},
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents classified as toxic, leaving the remaining rows unchanged."""
    return documents.filter(model.score("text") < 0.5)
