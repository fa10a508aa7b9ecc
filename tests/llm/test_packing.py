"""Tests for sequence packing: exact round trip of token IDs, cost balancing, and edge cases."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    place,
)
from ledgerloom.llm.queries import (
    packed_pieces,
    read_corpus_table,
    load_word_vocabulary,
)
from ledgerloom.llm.tokens import TOKEN_DTYPE, Encoder, Vocabulary
from tests.llm.support import make_documents_df, random_words
from tests.support import get_physical_plan, records


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


def test_packs_each_token_exactly_once_with_little_padding(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    encode = make_reference_encoder(load_word_vocabulary())
    tokens_by_doc = {
        row.doc_id: np.array(encode(row.text), TOKEN_DTYPE)
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    pieces = sorted(records(packed_df), key=lambda piece: piece["start"])
    packed_counts = Counter()
    for piece in pieces:
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    lengths = get_sequence_lengths(pieces)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(lengths.values()) == 2048 and lengths.total() > 0.99 * 2048 * len(
        lengths
    )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_per_word_encoding_matches_full_text_encoding():
    encoder = Encoder(load_word_vocabulary())
    encode = make_reference_encoder(load_word_vocabulary())
    edge_cases = st.sampled_from([*" \t\n\x1c\xa0.,!?'sSéİΣ7", "'ll", "<|endoftext|>"])

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.lists(edge_cases | st.text(max_size=2), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        token_ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(token_ids, sizes.cumsum()[:-1])] == [
            encode(text) for text in texts
        ]

    assert_matches_reference()


def test_assigns_piece_to_lowest_cost_sequence_not_shortest():
    # After placing [6] and [4, 3], the second sequence is longer but has the lower cost (25 vs. 36).
    pieces = place([3, 6, 2, 4], 10, AttentionCost(0, 1))
    assert pieces == [
        (0, 0, 1, 0, 6),
        (1, 0, 3, 0, 4),
        (1, 4, 0, 0, 3),
        (1, 7, 2, 0, 2),
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    pieces = place([6, 6, 6], 10, AttentionCost())
    assert pieces == [
        (0, 0, 0, 0, 6),
        (0, 6, 2, 0, 4),
        (1, 0, 1, 0, 6),
        (1, 6, 2, 4, 2),
    ]


def test_handles_edge_case_rows_with_small_pools_and_byte_level_vocabulary(spark):
    vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    rng = random.Random(4)
    encode = make_reference_encoder(vocabulary)
    texts = {
        0: None,
        1: "",
        None: "no  id",
        2: " ".join(random_words(rng, 30_000)),
        3: "twice",
        4: " " * 2**21 + "x",
        5: "end",
    }
    df = make_documents_df(
        spark,
        [(*row, "mine", 1) for row in [*texts.items(), (3, "twice")]],
        "ids string, partition int",
    )
    packed_df = pack_documents(df, vocabulary, capacity=64, pool_tokens=100).cache()
    pieces = records(packed_df)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["ids"], TOKEN_DTYPE
        ).tolist()
    assert sorted(tokens_by_doc.pop(3)) == sorted(2 * encode(texts.pop(3)))
    assert tokens_by_doc == {doc_id: encode(text) for doc_id, text in texts.items()}
    lengths = get_sequence_lengths(pieces)
    for sequence in records(assemble_sequences(packed_df, capacity=64, pad_id=70_000)):
        token_ids, unpadded_length = np.frombuffer(
            sequence["ids"], TOKEN_DTYPE
        ), lengths.pop(sequence["sequence_id"])
        assert (len(token_ids), sum(sequence["lengths"])) == (64, unpadded_length)
        assert (token_ids == 70_000).tolist() == [
            n >= unpadded_length for n in range(64)
        ]
    assert not lengths
    packed_df.unpersist()


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents_df(spark, []), load_word_vocabulary()).collect()
        == []
    )
