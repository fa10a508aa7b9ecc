"""Cost-balanced packing of documents into training sequences.

A piece of n tokens has an O(n^2) attention cost on top of an O(n) cost. Sequences of equal length can
therefore differ widely in cost, and the most expensive one bottlenecks the training step. To balance the
load, pieces are assigned longest first to the lowest-cost sequence with enough remaining capacity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import rebatch_by_size, lengths_to_offsets
from ledgerloom.llm.tokens import Encoder, Vocabulary

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_PARTITION = 2**32


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece. A layer of hidden size h takes 24h^2 FLOPs per token and 4h per pair; defaults use h = 1024."""

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, num_tokens: int) -> float:
        return self.linear * num_tokens + self.quadratic * num_tokens**2


def place(
    sizes: Iterable[int], capacity: int, cost_model: AttentionCost
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents of the given sizes into the minimum number of sequences.

    Returns (sequence index, offset, document index, start, length) for each piece. A document is split only
    if it fits in no sequence: it then fills the one with the most free space, and the remainder is requeued.
    """
    pending = [(-size, doc_idx, 0) for doc_idx, size in enumerate(sizes)]
    heapify(pending)
    num_sequences = -(sum(neg_size for neg_size, _, _ in pending) // capacity)
    # Piece sizes never increase, so a sequence moves from `fill_heap` to `cost_heap` once the current piece fits.
    fill_heap = [(0, 0.0, seq_idx) for seq_idx in range(num_sequences)]
    cost_heap = []
    pieces = []
    while pending:
        neg_size, doc_idx, start = heappop(pending)
        size = -neg_size
        while fill_heap and fill_heap[0][0] + size <= capacity:
            seq_length, seq_cost, seq_idx = heappop(fill_heap)
            heappush(cost_heap, (seq_cost, seq_length, seq_idx))
        if cost_heap:
            seq_cost, seq_length, seq_idx = heappop(cost_heap)
        else:
            seq_length, seq_cost, seq_idx = heappop(fill_heap)
        length = min(size, capacity - seq_length)
        pieces.append((seq_idx, seq_length, doc_idx, start, length))
        heappush(
            fill_heap, (seq_length + length, seq_cost + cost_model(length), seq_idx)
        )
        if length < size:
            heappush(pending, (length - size, doc_idx, start + length))
    return sorted(pieces)


def pack_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    cost_model: AttentionCost = AttentionCost(),
    pool_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize `text` and pack the token ids into sequences of at most `capacity`. Returns one row per piece.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens` tokens, a `sequence_id`
    and `offset` within that sequence, and token `ids` encoded as little-endian 32-bit integers.

    Each partition is packed independently in pools of about `pool_tokens`, which avoids shuffles and key skew.
    Total padding per pool is less than one sequence. Sequence ids are unique but not consecutive, and are
    deterministic for a given input partitioning.

    Null or empty text yields only the end-of-document token, and long text spans multiple sequences. All rows are
    packed, even with a null or duplicate doc_id. Ties are broken by row hash and by the lower sequence id.
    Empty input returns no pieces. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def pack_pool(
        pool: list[tuple[pa.Array, np.ndarray, np.ndarray]], first_sequence_id: int
    ) -> pa.RecordBatch:
        doc_ids, token_ids, sizes = zip(*pool, strict=True)
        token_ids, sizes = np.concatenate(token_ids), np.concatenate(sizes)
        seq_idx, offset, doc_idx, start, length = np.array(
            place(sizes.tolist(), capacity, cost_model)
        ).T
        pool_start = lengths_to_offsets(sizes)[doc_idx] + start
        columns = {
            "doc_id": pa.concat_arrays(doc_ids).take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": offset,
            "ids": pa.array(
                [
                    token_ids[low:high].tobytes()
                    for low, high in zip(pool_start, pool_start + length, strict=True)
                ]
            ),
        }
        return pa.record_batch(columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence_id, pool = None, 0, []
        for batch in rebatch_by_size(batches):
            if encoder is None:
                encoder = Encoder(vocabulary)
                next_sequence_id = (
                    batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
                )
            pool.append(
                (
                    pa.array(batch["doc_id"].to_pylist(), pa.int64()),
                    *encoder.encode(batch["text"]),
                )
            )
            if sum(len(token_ids) for _, token_ids, _ in pool) >= pool_tokens:
                yield (pieces := pack_pool(pool, next_sequence_id))
                next_sequence_id, pool = pieces["sequence_id"][-1].as_py() + 1, []
        if pool:
            yield pack_pool(pool, next_sequence_id)

    return (
        documents_df.select(
            F.col("doc_id").cast("long"),
            "text",
            F.spark_partition_id().alias("partition"),
        )
        # Sort so that a retried task builds the same pools regardless of input row order.
        .sortWithinPartitions(F.xxhash64("doc_id", "text")).mapInArrow(
            pack_partition, _PIECES_SCHEMA
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and piece `lengths` for attention masking."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )
