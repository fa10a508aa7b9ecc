"""Queries that run the corpus operators on a data directory, using our training corpus settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.embedding_dedup import embedding_components
from ledgerloom.llm.jaccard import jaccard_components
from ledgerloom.llm.language import identify_language, train_language_model
from ledgerloom.llm.lines import remove_similar_lines
from ledgerloom.llm.mixing import assign_cyclic_weights, plan_mix
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.substrings import remove_repeated_passages
from ledgerloom.llm.tokens import Vocabulary
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table using its Parquet schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 49k word-level BPE vocabulary, by default from `$TOKENIZER_DIR`. The end-of-document token id is 1."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=1, by_word=True)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_language(
        documents_df, train_language_model(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), load_word_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a checksum of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier lines removed."""
    return remove_similar_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = plan_mix(documents_df, assign_cyclic_weights(documents_df))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 50 == 0)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out of training for evaluation."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        documents_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
