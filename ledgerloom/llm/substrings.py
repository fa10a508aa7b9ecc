"""Removing passages that repeat an earlier document, by relative Lempel-Ziv parsing.

A document's reference is every document with a smaller id. To spread that reference over a cluster, each
window of words is given an anchor: the lowest hash among the short word runs inside it. Consecutive windows
with one anchor form a segment, and the segments of one anchor form a reference block. Equal windows have
equal anchors, so factoring each segment against its own block finds all that any block could offer.

1. Count the anchors. Most occur once, and their text never moves.
2. Send the other segments to their blocks, and there factor them greedily against those of earlier
   documents. A crowded anchor would make a large block, so it is split into one block per distinct window.
3. Merge each document's factors into spans and cut them out.

Hashes only route the segments. Factors are matched on the words themselves.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import chunked, offsets_of, owners, ranges, run_starts
from ledgerloom.llm.frames import stage_and_release
from ledgerloom.llm.words import Words, join_words, run_hashes, split_words, windows

_ANCHOR_WORDS = 5
# An anchor is crowded if it has more segments than this in the corpus, or in one chunk of a task.
_BLOCK_SEGMENTS, _CHUNK_SEGMENTS = 256, 8
# What a chunk knows of an anchor: nothing, that it is crowded, or that too and that another row says so.
_PLAIN, _REPORTS_CROWD, _IN_CROWD = range(3)
_FACTOR = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("variant", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_FACTORS = "doc_id long, variant int, start long, end long"


class ReferenceBlock:
    """Segments of earlier documents, indexed by their windows."""

    def __init__(self, window: int):
        self._window = window
        self._segments: set[str] = set()
        self._unindexed: list[str] = []
        self._index: dict[tuple[str, ...], tuple[tuple[str, ...], int]] = {}

    def extend(self, segments: set[str]) -> None:
        """Add segments. They are indexed when first needed, since most blocks only ever see exact copies."""
        self._unindexed += segments - self._segments
        self._segments |= segments

    def factors(self, segment: str) -> Iterator[tuple[int, int]]:
        """The (start, end) of each greedy factor that is at least a window long.

        A repeat may straddle the boundary where a factor ends, so the search resumes at the first window
        that crosses it.
        """
        if segment in self._segments:
            yield 0, segment.count(" ") + 1
            return
        window = self._window
        while self._unindexed:
            source = tuple(self._unindexed.pop().split(" "))
            for position in range(len(source) - window + 1):
                self._index.setdefault(
                    source[position : position + window], (source, position)
                )
        words, start = tuple(segment.split(" ")), 0
        while (end := start + window) <= len(words):
            if match := self._index.get(words[start:end]):
                source, shift = match[0], match[1] - start
                while (
                    end < min(len(words), len(source) - shift)
                    and words[end] == source[end + shift]
                ):
                    end += 1
                yield start, end
            start = end - window + 1


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word that lies in `window` consecutive words which a document with a smaller `doc_id` also has.

    Returns per row: `doc_id`, the kept words as `text` joined by one space, `n_words`, `n_removed` and the removed
    `spans` (`start` and `end` in words, the end excluded). Words are whatever lies between ASCII white space.

    A null or empty text has no words and comes back empty. Texts of any length are parsed whole. Repeats
    within a document stay, as do those between rows that tie on doc_id; repeated rows get equal results. A
    row with a null doc_id loses nothing and is no reference. An empty table stays empty. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    variant = F.hash("text")
    block = F.coalesce(
        "anchor", F.xxhash64(F.coalesce("segment", F.col("doc_id").cast("string")))
    )
    factors = (
        # Both joins take the texts unfiltered, so that they share one shuffle of them.
        texts.join(_shared_anchors(texts, window), "doc_id", "left")
        .withColumn("variant", variant)
        .sortWithinPartitions("doc_id", "variant")
        .mapInArrow(
            partial(_cut_segments, window=window),
            f"{_FACTORS}, anchor long, segment string",
        )
        .select(block.alias("block"), *_FACTOR.names, "segment")
        .repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(partial(_factor_blocks, window=window), _FACTORS)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("variant", "start", "end")).alias("factors"))
    )
    return (
        texts.join(factors, "doc_id", "left")
        .withColumn("variant", variant)
        .mapInArrow(
            _remove_factors,
            "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>",
        )
    )


def _segments(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Each segment's anchor, text, first word and number of windows."""
    text, start = windows(words.offsets, window)
    runs = run_hashes(words.hashes(), min(_ANCHOR_WORDS, window))
    lowest = runs.copy()
    for shift in range(1, window - _ANCHOR_WORDS + 1):
        np.minimum(lowest[:-shift], runs[shift:], out=lowest[:-shift])
    anchor = lowest[start].view(np.int64)
    first = run_starts(anchor, text)
    return anchor[first], text[first], start[first], np.diff(first, append=len(anchor))


def _shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Per `doc_id`, its anchors that occur more than once, as `shared` and `crowded` ones."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            anchor, text, _, _ = _segments(split_words(batch["text"]), window)
            _, first, which, counts = np.unique(
                anchor, return_index=True, return_inverse=True, return_counts=True
            )
            state = np.where(counts[which] > _CHUNK_SEGMENTS, _IN_CROWD, _PLAIN).astype(
                np.int8
            )
            state[first[counts > _CHUNK_SEGMENTS]] = _REPORTS_CROWD
            yield pa.record_batch(
                {"anchor": anchor, "doc_id": batch["doc_id"].take(text), "state": state}
            )

    # Of a crowd in a chunk, one row goes to the anchor's task and the others are salted by document.
    same_anchor = Window.partitionBy(
        "anchor", F.when(F.col("state") == _IN_CROWD, F.col("doc_id"))
    )
    segments = F.count("*").over(same_anchor)
    crowded = (segments > _BLOCK_SEGMENTS) | (F.max("state").over(same_anchor) > _PLAIN)
    lists = (
        texts.dropna()
        # A retried task must cut the same chunks, in whatever order its rows arrive.
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(anchors, "anchor long, doc_id long, state byte")
        .select(
            "doc_id",
            "anchor",
            (segments > 1).alias("repeated"),
            crowded.alias("crowded"),
        )
        .filter(F.col("repeated") | F.col("crowded"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("crowded"), F.col("anchor"))).alias("shared"),
            F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"),
        )
    )
    return stage_and_release(lists, "anchors")


def _cut_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """The segments of shared anchors and, without an anchor, the single windows of crowded ones.

    What repeats an earlier document of the same chunk is already a factor and goes on without its text.
    A hot passage thus reaches its blocks once per chunk, not once per document.
    """
    for batch in chunked(batch.filter(batch["shared"].is_valid()) for batch in batches):
        words = split_words(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        anchor, text, start, count = _segments(words, window)
        shared, crowded = (
            np.isin(anchor, batch[name].flatten().to_numpy())
            for name in ("shared", "crowded")
        )
        pieces = np.where(crowded, count, shared)
        anchor, text, count, crowded = (
            np.repeat(column, pieces) for column in (anchor, text, count, crowded)
        )
        start = ranges(start, pieces)
        length = np.where(crowded, window, count + window - 1)
        segments = join_words(words, ranges(start, length), length)

        codes = segments.dictionary_encode().indices.to_numpy()
        copied = (
            doc_ids[text] > doc_ids[text[np.unique(codes, return_index=True)[1]]][codes]
        )
        # Overlapping repeats of one window, as in a word said a thousand times, go as one row that spans them all.
        sent = np.flatnonzero(~copied)[np.argsort(codes[~copied], kind="stable")]
        stands_apart = ~crowded[sent] | (np.diff(start[sent], prepend=0) > window)
        first = run_starts(codes[sent], text[sent], stands_apart.cumsum())
        first, end = sent[first], np.maximum.reduceat((start + length)[sent], first)
        anchors = pa.array(anchor[first], mask=crowded[first])
        yield _located(
            batch, words, text[first], start[first], end, anchors, segments.take(first)
        )
        text, start, end = _spans(
            words, _covered(words, start[copied], (start + length)[copied])
        )
        blanks = (pa.nulls(len(text), column.type) for column in (anchors, segments))
        yield _located(batch, words, text, start, end, *blanks)


def _located(
    batch: pa.RecordBatch,
    words: Words,
    text: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    *more: pa.Array,
) -> pa.RecordBatch:
    """Rows for ranges of a chunk's words, with positions counted from the start of their own document."""
    base = words.offsets[text]
    place = [
        batch["doc_id"].take(text),
        batch["variant"].take(text),
        start - base,
        end - base,
    ]
    return pa.record_batch([*place, *more], [*_FACTOR.names, "anchor", "segment"])


def _factor_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def factors(rows: Iterable[tuple]) -> Iterator[tuple[int, int, int, int]]:
        for _, of_block in groupby(rows, itemgetter(0)):
            reference = ReferenceBlock(window)
            for doc_id, of_document in groupby(of_block, itemgetter(1)):
                own = set()
                for _, _, variant, start, end, segment in of_document:
                    if segment is None:
                        yield doc_id, variant, start, end
                        continue
                    own.add(segment)
                    for low, high in reference.factors(segment):
                        yield doc_id, variant, start + low, end - (
                            segment.count(" ") + 1 - high
                        )
                reference.extend(own)

    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
        for batch in batches
    )
    found = factors(row for batch in columns for row in zip(*batch, strict=True))
    while some := list(islice(found, 50_000)):
        yield pa.record_batch(list(zip(*some, strict=True)), schema=_FACTOR)


def _covered(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words lie in any of the ranges."""
    size = len(words.codes) + 1
    return (
        np.bincount(start, minlength=size) - np.bincount(end, minlength=size)
    ).cumsum()[:-1] > 0


def _spans(
    words: Words, covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, start and end of each longest run of covered words."""
    text = owners(words.counts)
    start = run_starts(covered, text)
    end = np.append(start, len(covered))[1:]
    chosen = covered[start]
    return text[start[chosen]], start[chosen], end[chosen]


def _remove_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        words = split_words(batch["text"])
        text = owners(batch["factors"].value_lengths().fill_null(0).to_numpy())
        variant, start, end = (
            column.to_numpy() for column in batch["factors"].flatten().flatten()
        )
        own = variant == batch["variant"].to_numpy()[text]
        base = words.offsets[text]
        removed = _covered(words, (base + start)[own], (base + end)[own])
        kept = np.diff(offsets_of(~removed)[words.offsets])
        text, start, end = _spans(words, removed)
        spans = pa.StructArray.from_arrays(
            [start - words.offsets[text], end - words.offsets[text]], ["start", "end"]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": join_words(words, ~removed, kept),
            "n_words": words.counts,
            "n_removed": words.counts - kept,
            "spans": pa.ListArray.from_arrays(
                offsets_of(np.bincount(text, minlength=len(batch))), spans
            ),
        }
        yield pa.record_batch(columns)
