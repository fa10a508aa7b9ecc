"""Language identification using word frequencies with character n-gram backoff.

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of its
longest known character n-grams. A text's score is the sum of its word scores. See Jauhiainen, Lindén and
Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    rebatch_by_size,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    iter_text_slices,
)
from ledgerloom.llm.frames import unnest_input_columns, nest_input_columns
from ledgerloom.llm.sampling import sample_texts
from ledgerloom.llm.words import (
    hash_strings,
    extract_letter_words,
    rolling_hashes,
    mix_hashes,
    sliding_windows,
)
from ledgerloom.sources.scratch import scratch_scope

UNDETERMINED = "und"
_WHOLE_WORD = 0


@dataclass(frozen=True)
class _FeatureFrequencies:
    """Sparse frequency table for features of one length, sorted by hash.

    The entries for feature i span `offsets[i]` to `offsets[i + 1]`. An entry's gain is the log10 ratio of the
    feature's frequency in that language to the frequency assigned to unseen features.
    """

    features: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained language identifier, with frequency tables keyed by feature length in backoff order."""

    languages: tuple[str, ...]
    frequencies: dict[int, _FeatureFrequencies]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix with the mean gain of each word's longest known features."""
        gains = np.zeros((len(self.languages), len(words)))
        unscored_idx = np.arange(len(words))
        for length, table in self.frequencies.items():
            word_idx, hashes = _extract_features(words.take(unscored_idx), length)
            slots = np.searchsorted(table.features, hashes) % len(table.features)
            is_known = table.features[slots] == hashes
            word_idx = word_idx[is_known]
            slots = slots[is_known]
            match_counts = np.bincount(word_idx, minlength=len(unscored_idx))
            sizes = table.offsets[slots + 1] - table.offsets[slots]
            word_idx = np.repeat(word_idx, sizes)
            entry_idx = concat_ranges(table.offsets[slots], sizes)
            np.add.at(
                gains,
                (table.languages[entry_idx], unscored_idx[word_idx]),
                table.gains[entry_idx] / match_counts[word_idx],
            )
            unscored_idx = unscored_idx[match_counts == 0]
        return gains

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and confidence (`score`) for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letters.any():
            words = extract_letter_words(texts.filter(has_letters))
            text_idx = parent_indices(words.counts)
            totals = np.array(
                [
                    np.bincount(text_idx, gains[words.codes])
                    for gains in self.word_gains(words.vocabulary)
                ]
            )
            # Words within a text are strongly correlated, so treat n words as sqrt(n) independent observations.
            odds = 10 ** ((totals - totals.max(axis=0)) / np.sqrt(words.counts))
            labels[has_letters] = np.array(self.languages, object)[
                totals.argmax(axis=0)
            ]
            scores[has_letters] = 1 / odds.sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each whole-word or character n-gram feature.

    For n > 1, words are padded with spaces so that n-grams capture word boundaries.
    """
    if length == _WHOLE_WORD:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padding = " " if length > 1 else ""
    padded = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_idx, starts = sliding_windows(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2 * len(padding)), length
    )
    return word_idx, rolling_hashes(mix_hashes(code_points), length)[starts].view(
        np.int64
    )


@scratch_scope()
def train_language_model(
    documents: DataFrame,
    sample_bytes: int = 2**24,
    longest_gram: int = 5,
    penalty: float = 7.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a model by counting words and character n-grams per `lang` in a sample of `text`.

    The sample contains at most `sample_bytes` of complete texts, split evenly across languages, which bounds
    the model size. Rows with a null text or lang are ignored, and duplicate texts are counted once. A feature
    not seen in a language is assigned the frequency 10 ** -`penalty` for that language.
    """
    lengths = [_WHOLE_WORD, *range(longest_gram, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            for label in batch["label"].unique():
                words = extract_letter_words(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                word_counts = np.bincount(words.codes)
                for length in lengths:
                    word_idx, hashes = _extract_features(words.vocabulary, length)
                    features, feature_idx = np.unique(hashes, return_inverse=True)
                    counts = np.bincount(feature_idx, word_counts[word_idx]).astype(
                        np.int64
                    )
                    constant_columns = [
                        pa.repeat(value, len(features)) for value in (label, length)
                    ]
                    yield pa.record_batch(
                        [*constant_columns, features, counts],
                        ["label", "length", "feature", "uses"],
                    )

    labelled_texts = documents.select(
        F.col("lang").cast("string").alias("label"), "text"
    )
    feature_counts = (
        sample_texts(labelled_texts, sample_bytes, seed)
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            count_features, "label string, length long, feature long, uses long"
        )
        .groupBy("label", "length", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = feature_counts["label"].unique().sort()
    frequencies = {}
    for length in lengths:
        if len(
            rows := feature_counts.filter(pc.field("length") == length).sort_by(
                "feature"
            )
        ):
            hashes, counts = rows["feature"].to_numpy(), rows["uses"].to_numpy()
            language_idx = pc.index_in(rows["label"], languages).to_numpy()
            gains = np.maximum(
                penalty
                + np.log10(counts / np.bincount(language_idx, counts)[language_idx]),
                0,
            )
            run_starts = find_run_starts(hashes)
            frequencies[length] = _FeatureFrequencies(
                hashes[run_starts],
                np.append(run_starts, len(hashes)),
                language_idx,
                gains,
            )
    return LanguageModel(tuple(languages.to_pylist()), frequencies)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`) and a confidence from 0 to 1 (`score`) based on the full `text`.

    Runs in a single scan with no shuffle. Returns `und` and 0 if the text is null, empty or has no letters, or if
    the model is empty. Ties resolve to the first language in code point order. Rows are scored independently,
    including duplicates. Other columns are preserved unless their names collide with an output column.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    model.predict(texts[row_slice])
                    for row_slice in iter_text_slices(texts)
                ]
            )

    predictions = nest_input_columns(documents, language=predict("text"))
    return unnest_input_columns(
        predictions, {name: F.col("language")[name] for name in ("lang_pred", "score")}
    )
