"""Exact Jaccard similarity self-join on word n-grams, using a blocked sparse product of the incidence matrix.

Matrix rows are the distinct shingle sets and columns are the shingles, ordered by ascending estimated frequency.
Two rows of sizes a and b match at threshold t if they share at least t / (1 + t) * (a + b) columns, which
implies an overlap of at least t times either size.

1. Prefix filtering: compute the product over each row's prefix (its rarest columns), excluding those that
   exact counts show to be the most frequent. Prune a pair if its prefix overlap plus the maximum possible
   overlap in the remaining columns is below the bound.
2. Blocking: a high-frequency column would generate too many pairs, so group its rows into a block with a pivot.
3. Verification: multiply the candidate pairs and blocks over all columns, in tiles. Rows that match their pivot
   are already connected through it, so only unmatched rows are compared with the rest of their block.

Column order is estimated from a sample. It only affects how much is pruned early, never the result.
Shingles are compared by their length and a 56-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    rebatch_by_size,
    lowest_reachable,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from ledgerloom.llm.frames import (
    stage_and_release,
    prefilter_by_key,
    unnest_input_columns,
    nest_input_columns,
)
from ledgerloom.llm.sampling import uniform_hash
from ledgerloom.llm.tiles import Tiles, compare_in_blocks
from ledgerloom.llm.words import rolling_hashes, split_words, sliding_windows
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.sources.scratch import persist_as_table, scratch_scope, stage

# Shingles that occur in more rows than this are processed in blocks instead of pairwise.
_SPARSE_COLUMN_ROWS = 24
# Approximate sample size (in documents) and hash table size for estimating shingle frequencies.
_ORDER_SAMPLE, _ORDER_SLOTS = 10_000, 2**22
# Approximate number of entries per tile side; each row adds a fixed overhead of `_ROW_ENTRIES`.
_TILE_ENTRIES, _ROW_ENTRIES = 2**19, 512
_COLUMNS_PER_PRODUCT = 2048


@scratch_scope()
def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find the connected components of documents with Jaccard similarity >= `threshold`.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest doc_id in the component) for each input row.
    Shingles are the distinct `width`-word n-grams of the full `text`, with ASCII lowercasing and no length
    limit. A text with fewer than `width` words produces one shingle.

    Null or empty texts have no shingles and never match. Rows with the same doc_id are all returned and
    share their matches. Rows with a null doc_id never match and get a null component. Empty input produces
    empty output. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold must lie in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    compute_signatures = partial(
        _compute_prefix_signatures,
        width=width,
        ratio=ratio,
        common=_find_frequent_shingle_slots(texts, width),
    )
    signatures = stage(
        texts.mapInArrow(
            compute_signatures, "id long, size long, digest binary, leading array<long>"
        ),
        "shingles",
    )

    valid_rows = signatures.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    duplicate_groups = valid_rows.groupBy("digest").agg(
        F.min("id").alias("root"), F.count("*").alias("rows")
    )
    duplicate_groups = stage(duplicate_groups.filter(F.col("rows") > 1), "copies")
    duplicate_edges = lookup_join(
        valid_rows.select("id", "digest"), duplicate_groups, ["digest"], "inner"
    ).select("id", "root")
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    distinct_sets = (
        valid_rows.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("id", "size", "leading")
    )

    edges = stage(
        union_all([duplicate_edges, *_find_edges(texts, distinct_sets, width, ratio)]),
        "links",
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    assignments = signatures.join(components, "id", "left").select(
        "id", "size", F.coalesce("component", "id")
    )
    return persist_as_table(
        assignments.toDF("doc_id", "n_shingles", "component_id"), "jaccard-components"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each `jaccard_components` group.

    Ties on doc_id are broken by ascending text. All rows with a null doc_id are kept. Retained rows are unchanged.
    """
    components = jaccard_components(documents, width, threshold)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows = nest_input_columns(documents, doc_id=F.col("doc_id").cast("long"))
    deduplicated = (
        rows.filter(F.col("doc_id").isNotNull())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text")),
        )
        .filter(F.col("place") == 1)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return unnest_input_columns(deduplicated, {}).union(
        documents.filter(F.col("doc_id").isNull())
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints. Long shingles, which tend to be rare, sort first."""
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    word_idx = concat_ranges(offsets[:-1], words.counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    lengths = np.zeros(offsets[-1], np.int64)
    hashes[word_idx], lengths[word_idx] = (
        words.hashes(),
        pc.binary_length(words.vocabulary).to_numpy()[words.codes],
    )
    text_idx, starts = sliding_windows(offsets, width)
    byte_offsets = lengths_to_offsets(lengths)
    length_keys = 127 - np.minimum(
        byte_offsets[starts + width] - byte_offsets[starts], 255
    )
    fingerprints = length_keys << 56 | (
        rolling_hashes(hashes, width)[starts] >> np.uint64(8)
    ).view(np.int64)
    bounds = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))).tolist()
    sorted_shingles = (
        np.sort(fingerprints[start:end]) for start, end in pairwise(bounds)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def _to_list_array(shingle_sets: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets),
    )


def _find_frequent_shingle_slots(
    texts: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots and log2 document frequencies of shingles found in multiple sampled texts.

    The result has at most `_ORDER_SLOTS` entries.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {"shingle": np.concatenate(_build_shingle_sets(batch["text"], width))}
            )

    frequent_slots = (
        texts.filter(uniform_hash(0, "id", "text") * texts.count() < _ORDER_SAMPLE)
        .mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(F.col("count") > 1)
        .groupBy(F.pmod("shingle", F.lit(_ORDER_SLOTS)).cast("int").alias("slot"))
        .agg(F.log2(F.max("count")).cast("byte").alias("level"))
    )
    frequent_slots = stage_and_release(frequent_slots, "common-shingles").toArrow()
    return frequent_slots["slot"].to_numpy(), frequent_slots["level"].to_numpy()


def _compute_prefix_signatures(
    batches: Iterator[pa.RecordBatch],
    width: int,
    ratio: Fraction,
    common: tuple[np.ndarray, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the size, digest and prefix of each row's shingle set.

    The suffix is slightly shorter than the minimum overlap for a match, so a pair must share several prefix
    shingles, which is unlikely to happen by chance.
    """
    log_frequencies = np.zeros(_ORDER_SLOTS, np.int8)
    log_frequencies[common[0]] = common[1]

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        min_overlap = -(-len(shingles) * ratio.numerator // ratio.denominator)
        rarest_first = np.argsort(
            log_frequencies[shingles & (_ORDER_SLOTS - 1)], kind="stable"
        )
        return shingles[
            rarest_first[: len(shingles) - min_overlap + 3 + min_overlap // 25]
        ]

    for batch in rebatch_by_size(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        columns = {
            "id": batch["id"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "leading": _to_list_array(
                [select_prefix(shingles) for shingles in shingle_sets]
            ),
        }
        yield pa.record_batch(columns)


def _filter_shared_prefix_entries(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the prefix entries that can produce a match, with the row `count` of each shingle (`column`).

    A row shares more than `slack` prefix shingles with any row it matches, so it is pruned if it shares at most
    that many with all other rows combined. The slack also allows skipping its most frequent prefix shingles,
    which is where boilerplate appears.
    """
    rows = stage_and_release(rows, "distinct-sets")
    suffix_size = (F.col("size") - F.size("leading")).alias("trailing")
    entries = rows.select(
        "id", "size", suffix_size, F.posexplode("leading").alias("position", "column")
    )
    shared_shingles = stage_and_release(
        entries.groupBy("column").count().filter(F.col("count") > 1), "columns"
    )
    slack = F.expr(f"(size * {ratio.numerator} - 1) div {ratio.denominator}") - F.col(
        "trailing"
    )
    id_window = Window.partitionBy("id")
    entries = (
        # Both sides come directly from a shuffle, so AQE can split the skewed partition of a hot join key.
        entries.join(shared_shingles.hint("shuffle_hash"), "column")
        .withColumn("spared", F.floor(slack * 2 / 3))
        .withColumn(
            "place", F.dense_rank().over(id_window.orderBy(F.desc("count"), "column"))
        )
        .withColumn("shared", F.count("*").over(id_window))
        .filter((F.col("shared") > slack) & (F.col("place") > F.col("spared")))
    )
    return stage_and_release(entries.drop("place", "shared"), "entries")


def _find_candidate_pairs(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Self-join the prefix entries to pair each `id` with the smaller ids (`group`) that could match it."""
    row_columns = ("id", "size", "trailing", "spared")
    other_entries = entries.select(
        "column", *(F.col(name).alias(f"other_{name}") for name in row_columns)
    )
    max_remaining_overlap = F.greatest("trailing", "other_trailing") + F.greatest(
        "spared", "other_spared"
    )

    def meets_threshold(overlap):
        combined_size = F.col("size") + F.col("other_size")
        return (
            overlap * (ratio.numerator + ratio.denominator)
            >= combined_size * ratio.numerator
        )

    return (
        entries.join(other_entries, "column")
        .filter(
            (F.col("other_id") < F.col("id"))
            & meets_threshold(F.least("size", "other_size"))
        )
        .groupBy(
            "id",
            "size",
            "other_id",
            "other_size",
            max_remaining_overlap.alias("unseen"),
        )
        .count()
        .filter(meets_threshold(F.col("count") + F.col("unseen")))
        .select(F.col("other_id").alias("group"), "id")
    )


def _assign_pivot_groups(entries: DataFrame) -> DataFrame:
    """Pair each `id` with the pivot (`group`) of each of its shingles.

    A shingle's pivot is the row with the fewest rarer shingles, which is the least modified variant of a text.
    """
    pivots = stage(
        entries.groupBy("column").agg(
            F.min(F.struct("position", "id"))["id"].alias("group")
        ),
        "leaders",
    )
    return (
        lookup_join(entries, pivots, ["column"])
        .filter(F.col("id") != F.col("group"))
        .select("group", "id")
        .distinct()
    )


def _find_edges(
    texts: DataFrame, rows: DataFrame, width: int, ratio: Fraction
) -> list[DataFrame]:
    """Return (`id`, `root`) edge DataFrames with the same connected components as the full similarity graph."""
    entries = _filter_shared_prefix_entries(rows, ratio)
    is_sparse = F.col("count") <= _SPARSE_COLUMN_ROWS
    blocks = stage(_assign_pivot_groups(entries.filter(~is_sparse)), "blocks")
    candidates = stage_and_release(
        _find_candidate_pairs(entries.filter(is_sparse), ratio)
        .union(blocks)
        .distinct(),
        "candidates",
    )
    pivots = candidates.select("group", F.col("group").alias("id")).distinct()

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": _to_list_array(
                        _build_shingle_sets(batch["text"], width)
                    ),
                }
            )

    candidate_ids = stage(
        candidates.select(F.explode(F.array("group", "id")).alias("id")).distinct(),
        "wanted",
    )
    texts = prefilter_by_key(texts, candidate_ids, "id").join(
        candidate_ids, "id", "left_semi"
    )
    shingle_sets = texts.mapInArrow(
        compute_shingle_sets, "id long, shingles array<long>"
    )
    shingle_sets = stage_and_release(
        shingle_sets.withColumn("size", F.size("shingles")), "sets"
    )

    def verify_candidates(probes: DataFrame, members: DataFrame) -> DataFrame:
        probes = probes.join(shingle_sets, "id")
        members = members.join(shingle_sets, "id")
        tile_fraction = (F.col("size") + _ROW_ENTRIES) / _TILE_ENTRIES
        compare_tiles = partial(_find_tile_edges, ratio=ratio)
        edges = compare_in_blocks(
            probes,
            members,
            compare_tiles,
            "group long, id long, root long",
            tile_fraction,
        )
        return stage_and_release(edges, "linked")

    pivot_edges = verify_candidates(pivots, candidates)
    unmatched_rows = stage(
        blocks.join(pivot_edges, ["group", "id"], "left_anti"), "strays"
    )
    unresolved_blocks = lookup_join(
        blocks,
        stage(unmatched_rows.select("group").distinct(), "unsettled"),
        ["group"],
        "left_semi",
    )
    return [
        pivot_edges.drop("group"),
        verify_candidates(unmatched_rows, unresolved_blocks).drop("group"),
    ]


def _find_tile_edges(tiles: Tiles, ratio: Fraction) -> Iterator[pa.RecordBatch]:
    for probes, members in tiles:
        combined_sizes = (
            probes["size"].to_numpy().astype(np.int64)[:, None]
            + members["size"].to_numpy()
        )
        is_match = (
            _count_overlaps(probes, members) * (ratio.numerator + ratio.denominator)
            >= combined_sizes * ratio.numerator
        )
        probe_ids = probes["id"].to_numpy()
        member_ids = members["id"].to_numpy()
        probe_idx, member_idx = np.nonzero(
            is_match & (probe_ids[:, None] != member_ids)
        )
        if len(probe_idx):
            ids, roots = lowest_reachable(probe_ids[probe_idx], member_ids[member_idx])
            yield pa.record_batch(
                {
                    "group": pa.repeat(probes["group"][0], len(ids)),
                    "id": ids,
                    "root": roots,
                }
            )


def _count_overlaps(probes: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    """Count the shared shingles of each probe-member pair by multiplying their incidence matrices.

    The product is accumulated over column blocks and only includes shingles that occur in more than one id.
    """
    rows = pa.concat_batches([probes, members])
    shingles = rows["shingles"].flatten().to_numpy()
    order = np.argsort(shingles)
    row_idx = parent_indices(rows["size"].to_numpy())[order]
    run_starts = find_run_starts(shingles[order])
    ids = rows["id"].to_numpy()[row_idx]
    is_shared = np.minimum.reduceat(ids, run_starts) != np.maximum.reduceat(
        ids, run_starts
    )
    run_starts, counts = (
        run_starts[is_shared],
        np.diff(run_starts, append=len(row_idx))[is_shared],
    )
    overlaps = np.zeros((len(probes), len(members)), np.int64)
    for start in range(0, len(run_starts), _COLUMNS_PER_PRODUCT):
        column_slice = slice(start, start + _COLUMNS_PER_PRODUCT)
        block = np.zeros((len(rows), len(run_starts[column_slice])), np.float32)
        block[
            row_idx[concat_ranges(run_starts[column_slice], counts[column_slice])],
            parent_indices(counts[column_slice]),
        ] = 1
        overlaps += (block[: len(probes)] @ block[len(probes) :].T).astype(np.int64)
    return overlaps
