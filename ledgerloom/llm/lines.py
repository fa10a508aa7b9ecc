"""Fuzzy line deduplication using only built-in Spark expressions.

Each line is normalised and fingerprinted with a 64-bit SimHash of its distinct words. When split into blocks, two
hashes within Hamming distance d differ in at most d blocks, so each combination of all but d blocks is a join key.
See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).

These keys find large clusters of near-duplicates cheaply but miss most similar pairs. The exhaustive search in
`edit_candidates` then finds the pairs that are not already in the same cluster.

A line's key is a struct of its document key and line number, so the minimum key is the first occurrence.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.edit_candidates import find_candidate_pairs
from ledgerloom.llm.edit_distance import within_edit_distance
from ledgerloom.llm.frames import (
    shuffle_cleanup,
    stage_and_release,
    prefilter_by_key,
    unnest_input_columns,
    nest_input_columns,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sizing import estimate_partition_count
from ledgerloom.session import release_planning_memory
from ledgerloom.sources.scratch import persist_as_table, scratch_folder, scratch_scope

_SIMHASH_BITS = 64
# Pack two counters into the 32-bit halves of a long, so one sum counts the votes for two SimHash bits.
_BOTH_HALVES = 1 << 32 | 1
# Lines are sorted by length and written in small Parquet pages, so length filters can skip irrelevant pages.
_LINES_PER_PAGE = 500


@dataclass(frozen=True)
class LineMatchConfig:
    """Line matching settings. Two lines match if their edit similarity is at least `min_similarity`.

    Lines whose SimHashes differ in at most `max_distance` of `blocks` blocks are compared first. The defaults give
    six 32-bit join keys. These two settings only affect performance, never the result.
    """

    min_similarity: float = 0.85
    blocks: int = 4
    max_distance: int = 2

    def __post_init__(self):
        if not (
            0 <= self.max_distance < self.blocks <= _SIMHASH_BITS
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "blocks must exceed max_distance, and min_similarity must lie in (0, 1]"
            )

    def masks(self) -> list[int]:
        """Return the bitmask for each join key as a signed 64-bit integer."""
        block_sets = combinations(range(self.blocks), self.blocks - self.max_distance)
        masks = (
            sum(
                1 << bit
                for bit in range(_SIMHASH_BITS)
                if bit * self.blocks // _SIMHASH_BITS in block_set
            )
            for block_set in block_sets
        )
        return [mask - (mask >> (_SIMHASH_BITS - 1) << _SIMHASH_BITS) for mask in masks]

    def allowed_edits(self, length: Column | str, other_length: Column | str) -> Column:
        """Return the maximum edit distance at which lines of the given lengths still match."""
        return F.floor(
            F.greatest(length, other_length) * (1 - self.min_similarity) + 1e-9
        ).cast("int")


def _words(line: Column | str) -> Column:
    """Tokenise a line into lowercase runs of letters, marks and digits."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{LD}\p{M}]+"), 0)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("variant"))


def fingerprint_lines(documents: DataFrame) -> DataFrame:
    """Return the `digest`, `length` and `simhash` of the normalised text of each `line`."""
    digest_and_length = [
        F.xxhash64("normal").alias("digest"),
        F.length("normal").alias("length"),
    ]
    words = (
        documents.select(_document_key().alias("document"), "text")
        .select(
            "document.*", F.posexplode(F.split("text", "\n")).alias("number", "text")
        )
        .withColumn("words", _words("text"))
        .withColumn("normal", F.array_join("words", " "))
        .select("doc_id", "variant", "number", "words", *digest_and_length)
        .withColumn("word", F.explode_outer(F.array_distinct("words")))
        .withColumn("hash", F.xxhash64("word"))
    )
    votes = [
        F.expr(f"sum(shiftright(hash, {bit}) & {_BOTH_HALVES}L) AS votes_{bit}")
        for bit in range(32)
    ]
    # The digest adds half a vote as a tie-breaker. The bias makes a majority carry into bit 30 of its 32-bit counter.
    bias = (2**30 - 1 - F.count("*")) * _BOTH_HALVES
    tallies = (
        f"(shiftleft(votes_{bit}, 1) | shiftright(digest, {bit}) & {_BOTH_HALVES}L) + bias"
        for bit in range(32)
    )
    bits = (
        f"shiftleft(shiftright({tally}, 30) & {_BOTH_HALVES}L, {bit})"
        for bit, tally in enumerate(tallies)
    )
    line_key = F.struct(F.struct("doc_id", "variant").alias("document"), "number")
    return (
        words.groupBy("doc_id", "variant", "number", "digest", "length")
        .agg(bias.alias("bias"), *votes)
        .select(
            line_key.alias("line"),
            "digest",
            "length",
            F.expr(" | ".join(bits)).alias("simhash"),
        )
    )


@scratch_scope()
def remove_similar_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate equal or similar lines, keeping the first by `doc_id` and position in each connected component.

    Returns every row with its rewritten `text`, original line count (`n_lines`) and `n_removed`. Lines are split on
    line feeds and have no length limit. Matching ignores case, punctuation and spacing. Lines without a letter or
    digit are always kept. Null text stays null and has no lines; empty text stays empty.

    Duplicate rows are treated as one document and get identical results. Null doc_ids sort first, and ties on
    doc_id are broken by a hash of the text. Empty input produces empty output. Other columns are preserved
    unless their names collide with an output column.
    """
    first_occurrences = stage_and_release(
        fingerprint_lines(documents)
        .groupBy(
            "digest", "simhash", "length", F.when(F.col("length") == 0, F.col("line"))
        )
        .agg(F.min("line").alias("line"))
        .select("line", "simhash", "length"),
        "lines",
    )
    components = connected_components(
        _find_edges(documents, first_occurrences.filter(F.col("length") > 0), matching)
    )
    duplicate_lines = components.filter(F.col("node") != F.col("component")).select(
        F.col("node").alias("line")
    )
    retained_lines = persist_as_table(
        first_occurrences.join(duplicate_lines, "line", "left_anti")
        .select("line.*")
        .repartition("document")
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("number")).alias("numbers")),
        "kept-lines",
    )
    release_planning_memory(documents.sparkSession)
    text = F.col("row.text")
    line_numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    n_lines = F.zeroifnull(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")
    output_columns = {
        "text": F.when(
            text.isNotNull(), F.array_join(_select_lines(text, line_numbers), "\n")
        ),
        "n_lines": n_lines,
        "n_removed": n_lines - F.size(line_numbers),
    }
    return unnest_input_columns(
        nest_input_columns(documents, document=_document_key()).join(
            retained_lines, "document", "left"
        ),
        output_columns,
    )


def _select_lines(text: Column | str, line_numbers: Column | str) -> Column:
    """Return the lines at `line_numbers`. The outer lambda only ensures that the text is split once."""
    wrapped_lines = F.array(F.split(text, "\n"))
    return F.transform(
        wrapped_lines,
        lambda lines: F.transform(line_numbers, lambda number: lines[number]),
    )[0]


def _find_edges(
    documents: DataFrame, lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return enough edges between similar lines to preserve the components of the full similarity graph.

    Lines are first compared with their bucket's pivot (its first line). The resulting connected lines form
    clusters, which need no further internal comparisons. All lines are then searched for cross-cluster matches.
    That search stages the texts once and retains only the edges from each batch.
    """
    bucket_keys = [
        F.xxhash64(F.lit(index), F.col("simhash").bitwiseAND(mask))
        for index, mask in enumerate(matching.masks())
    ]
    bucketed_lines = lines.select(
        "line", "length", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    spark = lines.sparkSession
    pivot_edges_path = scratch_folder(spark, "family-links")
    edges_path = scratch_folder(spark, "line-links")
    edge_reader = spark.read.schema(
        lines.select("line", F.col("line").alias("other")).schema
    )

    with scratch_scope():
        pairs = _build_pivot_pairs(bucketed_lines, matching)
        candidate_lines = pairs.select(
            F.explode(F.array("line", "other")).alias("line")
        )
        _append_edges(
            pairs,
            _stage_normalized_lines(documents, candidate_lines),
            matching,
            pivot_edges_path,
        )
    release_planning_memory(spark)
    clusters = connected_components(edge_reader.parquet(pivot_edges_path)).toDF(
        "line", "other"
    )
    clusters.write.parquet(edges_path, mode="append")

    cluster_id = F.xxhash64(F.coalesce("other", "line")).alias("family")
    with scratch_scope():
        texts = _stage_normalized_lines(
            documents, lines.join(clusters, "line", "left").select("line", cluster_id)
        )
        find_candidate_pairs(
            texts,
            lambda length: matching.allowed_edits(length, length),
            lambda pairs: _append_edges(pairs, texts, matching, edges_path),
        )
    return edge_reader.parquet(edges_path)


def _build_pivot_pairs(
    bucketed_lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Pair each `line` with the pivot (`other`) of each of its buckets, unless their lengths rule out a match."""
    shared_buckets = stage_and_release(
        bucketed_lines.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket"),
        "buckets",
    )
    members = stage_and_release(
        bucketed_lines.join(shared_buckets.hint("shuffle_hash"), "bucket", "left_semi"),
        "members",
    )
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("line", "length")).alias("pivot")
    )
    pairs = (
        lookup_join(members, stage_and_release(pivots, "pivots"), ["bucket"])
        .filter(F.col("line") != F.col("pivot.line"))
        .filter(
            F.abs(F.col("length") - F.col("pivot.length"))
            <= matching.allowed_edits("length", "pivot.length")
        )
        .select("line", F.col("pivot.line").alias("other"))
    )
    return stage_and_release(pairs.distinct(), "line-pairs")


def _stage_normalized_lines(
    documents: DataFrame, requested_lines: DataFrame
) -> DataFrame:
    """Stage each requested `line` with its other columns, normalised text (`normal`), normalised `length` and `id`."""
    extra_columns = requested_lines.drop("line").columns
    lines_by_document = requested_lines.groupBy("line.document").agg(
        F.collect_set(F.struct("line.number", *extra_columns)).alias("picks")
    )
    lines_by_document = stage_and_release(lines_by_document, "wanted-lines")
    selected_lines = F.arrays_zip("picks", _select_lines("text", "picks.number"))
    line_key = F.struct("document", F.col("pick.number").alias("number")).alias("line")
    # Staged fields are nullable. An implicit cast in the join would hide the partitioning and add two shuffles.
    document_key = (
        _document_key()
        .cast(lines_by_document.schema["document"].dataType)
        .alias("document")
    )
    texts = (
        prefilter_by_key(
            documents.select(document_key, "text"), lines_by_document, "document"
        )
        # Shuffle the texts once for both the join and the deduplication.
        .repartition("document")
        .join(lines_by_document, "document")
        .select("document", F.inline(selected_lines).alias("pick", "text"))
        .distinct()
        .select(
            line_key,
            *(f"pick.{name}" for name in extra_columns),
            F.array_join(_words("text"), " ").alias("normal"),
        )
        .withColumns(
            {"length": F.length("normal"), "id": F.monotonically_increasing_id()}
        )
        .sortWithinPartitions("length")
    )
    spark = documents.sparkSession
    staging_path = scratch_folder(spark, "line-texts")
    with shuffle_cleanup(spark):
        texts.write.option("parquet.page.row.count.limit", _LINES_PER_PAGE).parquet(
            staging_path, "append", compression="zstd"
        )
    return spark.read.schema(texts.schema).parquet(staging_path)


def _append_edges(
    pairs: DataFrame, texts: DataFrame, matching: LineMatchConfig, output_path: str
) -> None:
    """Append the pairs that meet the edit similarity threshold to `output_path` as (`line`, `other`) edges.

    The staged `pairs` reference both lines by the same key column of `texts`. Their first column must have the
    name of that join key.
    """
    join_key = pairs.columns[0]
    other_texts = texts.select(join_key, "line", "normal", "length").toDF(
        "other", "other_line", "other_normal", "other_length"
    )
    edges = (
        lookup_join(pairs, prefilter_by_key(other_texts, pairs, "other"), ["other"])
        .repartition(estimate_partition_count(texts), join_key)
        .join(prefilter_by_key(texts, pairs, join_key), join_key)
        .withColumn("allowed", matching.allowed_edits("length", "other_length"))
        .filter(
            within_edit_distance(
                F.col("normal"), F.col("other_normal"), F.col("allowed")
            )
        )
    )
    with shuffle_cleanup(pairs.sparkSession):
        edges.select("line", F.col("other_line").alias("other")).write.parquet(
            output_path, mode="append"
        )
