"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

Each tree level projects onto one random direction, and each node splits at the sample median.
Every row is indexed by its leaf in every tree. A query traverses all trees best-first through a shared
priority queue ordered by split margin, and the candidates in the probed leaves are reranked
by exact cosine similarity.

The number of leaves needed to reach the target recall depends on the data, so it is calibrated on a sample of indexed rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import islice
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import concat_ranges, find_run_starts
from ledgerloom.llm.tiles import Tiles, compare_in_blocks
from ledgerloom.llm.vectors import (
    TILE_VECTORS,
    to_scaled_matrix,
    cosine_similarities,
    sample_vectors,
    normalize_rows,
    select_valid_vectors,
)
from ledgerloom.sources.scratch import (
    persist_as_table,
    literal_table,
    scratch_scope,
    stage,
)

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_NODE = 16
_CALIBRATION_ROWS = 256
_MERGE_AFTER_ROWS = 2**18


@dataclass(frozen=True)
class Forest:
    """Random projection trees of equal depth. The root is node 1, and the children of node n are 2n and 2n + 1.

    `directions` is indexed by tree and level, and `splits` by tree and node. Nodes too deep to be in `splits`
    have too few samples to fit a median, so they use the per-level threshold in `centres`.
    """

    directions: np.ndarray
    splits: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit the forest on a sample of unit vectors."""
        directions = np.random.default_rng(seed).normal(
            size=(trees, depth, sample.shape[1])
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        projections = directions @ sample.T
        fitted_depth = min(depth, (len(sample) // _SAMPLE_ROWS_PER_NODE).bit_length())
        splits = np.zeros((trees, 2**fitted_depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), int)
            for values in projections[tree, :fitted_depth]:
                order = np.lexsort((values, nodes))
                node_starts = find_run_starts(nodes[order])
                median_idx = order[
                    node_starts + (np.diff(node_starts, append=len(order)) - 1) // 2
                ]
                splits[tree, nodes[median_idx]] = values[median_idx]
                nodes = 2 * nodes + (values > splits[tree, nodes])
        return cls(directions, splits, directions @ sample.mean(axis=0))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's leaf id in each tree. Leaf ids are unique across the forest."""
        trees, depth, _ = self.directions.shape
        nodes = np.ones((len(vectors), trees), np.int64)
        for level in range(depth):
            is_fitted = 2**level < self.splits.shape[1]
            splits = (
                self.splits[np.arange(trees), nodes]
                if is_fitted
                else self.centres[:, level]
            )
            nodes = 2 * nodes + (vectors @ self.directions[:, level].T > splits)
        return nodes * trees + np.arange(trees)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-first for a unit vector, ordered by the sum of squared margins of the splits crossed."""
        trees, depth, _ = self.directions.shape
        projections = (self.directions @ query).tolist()
        fitted_node_limit = self.splits.shape[1]
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            penalty, tree, node = heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                split = (
                    self.splits.item(tree, node)
                    if node < fitted_node_limit
                    else self.centres.item(tree, level)
                )
                margin = projections[tree][level] - split
                node = 2 * node + (margin > 0)
                heappush(queue, (penalty + margin * margin, tree, node ^ 1))
            yield node * trees + tree


@scratch_scope()
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    trees: int = 16,
    leaf_rows: int = 256,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`. The forest is fitted on at most `sample_rows` rows, then indexes the
    full table. The number of leaves probed per query is calibrated to reach the target `recall` on a sample.

    A query never matches its own id, and ties are broken by the smaller vec_id. Rows rejected by
    `select_valid_vectors` are excluded. Duplicate ids are merged, keeping the highest score. The result is
    empty if there are no valid candidates or no valid queries. Other columns are ignored.
    """
    # Only the k + 1 smallest ids of identical vectors can be returned, so drop the rest to limit skew.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    vectors_df = (
        select_valid_vectors(embeddings)
        .withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k + 1)
    )
    vectors_df = stage(vectors_df.select("id", "vector").distinct(), "vectors")
    if not (row_count := vectors_df.count()):
        return _rank_neighbours(
            literal_table(embeddings.sparkSession, [], _SCORES_SCHEMA), k
        )
    sample = sample_vectors(vectors_df, row_count, sample_rows, seed)
    sample_matrix = normalize_rows(to_scaled_matrix(sample["vector"]))
    forest = Forest.fit(
        sample_matrix, trees, max(ceil(log2(row_count / leaf_rows)), 0), seed
    )
    num_probes = max(
        _calibrate_leaf_count(
            forest, vectors_df, sample[:_CALIBRATION_ROWS], k, recall
        ),
        2 * trees,
    )

    @F.arrow_udf("array<long>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.leaves(normalize_rows(to_scaled_matrix(vectors)))),
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("array<long>")
    def probe_leaves(vectors: pa.Array) -> pa.Array:
        traversals = (
            islice(forest.walk(query), num_probes)
            for query in normalize_rows(to_scaled_matrix(vectors))
        )
        return pa.array(
            [np.fromiter(traversal, np.int64) for traversal in traversals],
            pa.list_(pa.int64()),
        )

    probes_df = stage(
        select_valid_vectors(queries, sample_matrix.shape[1])
        .distinct()
        .withColumn("group", probe_leaves("vector")),
        "probes",
    )
    index_df = stage(vectors_df.withColumn("group", assign_leaves("vector")), "index")
    probes_df, index_df = (
        df.withColumn("group", F.explode("group")) for df in (probes_df, index_df)
    )
    scores_df = compare_in_blocks(
        probes_df,
        index_df,
        partial(_rerank, k=k),
        _SCORES_SCHEMA,
        F.lit(1 / TILE_VECTORS),
    )
    return persist_as_table(_rank_neighbours(scores_df, k), "neighbours")


def _rank_neighbours(scores_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scores_df.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _calibrate_leaf_count(
    forest: Forest,
    rows: DataFrame,
    sample_queries: pa.RecordBatch,
    k: int,
    recall: float,
) -> int:
    """Return how many leaves the sample queries must probe to reach `recall`, using a brute-force scan as ground truth."""
    # Copy the slice, since pickling it would serialize the entire underlying sample.
    sample_queries = sample_queries.take(np.arange(len(sample_queries)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rerank(((sample_queries, batch) for batch in batches), k)

    top_k_df = _rank_neighbours(
        rows.mapInArrow(score_partition, _SCORES_SCHEMA), k
    ).select("query_id", F.col("vec_id").alias("id"))
    neighbours_df = rows.join(F.broadcast(top_k_df), "id")
    ground_truth = (
        neighbours_df.groupBy("query_id", "id")
        .agg(F.min("vector").alias("vector"))
        .toArrow()
    )
    if not len(ground_truth):
        return 0
    neighbour_leaves = forest.leaves(
        normalize_rows(to_scaled_matrix(ground_truth["vector"].combine_chunks()))
    )
    probe_counts = []
    for query_id, query in zip(
        sample_queries["id"].to_numpy(),
        normalize_rows(to_scaled_matrix(sample_queries["vector"])),
        strict=True,
    ):
        remaining = [
            set(leaves)
            for leaves in neighbour_leaves[
                ground_truth["query_id"].to_numpy() == query_id
            ].tolist()
        ]
        for num_probes, leaf in enumerate(forest.walk(query), 1):
            probe_counts += [num_probes for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    return int(np.quantile(probe_counts, recall, method="higher"))


def _rerank(tiles: Tiles, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top candidates by exact cosine similarity, buffering and merging results across tiles."""
    buffer, buffered_rows = [], 0
    for query_batch, candidate_batch in tiles:
        query_ids = query_batch["id"].to_numpy()
        candidate_ids = candidate_batch["id"].to_numpy()
        queries = to_scaled_matrix(query_batch["vector"])
        candidates = to_scaled_matrix(candidate_batch["vector"])
        approx_scores = np.where(
            query_ids[:, None] == candidate_ids,
            -np.inf,
            normalize_rows(queries) @ normalize_rows(candidates).T,
        )
        top_n = min(
            k + len(candidate_ids) - len(set(candidate_ids.tolist())),
            len(candidate_ids),
        )
        cutoff = np.partition(approx_scores, -top_n, axis=1)[:, [-top_n]]
        query_idx, candidate_idx = np.nonzero(approx_scores > cutoff - 1e-12)
        buffer.append(
            (
                query_ids[query_idx],
                candidate_ids[candidate_idx],
                cosine_similarities(queries, candidates, query_idx, candidate_idx),
            )
        )
        if (buffered_rows := buffered_rows + len(query_idx)) > _MERGE_AFTER_ROWS:
            yield _merge_top_k(buffer, k)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _merge_top_k(buffer, k)


def _merge_top_k(
    partial_results: list[tuple[np.ndarray, ...]], k: int
) -> pa.RecordBatch:
    query_ids, candidate_ids, scores = (
        np.concatenate(column) for column in zip(*partial_results, strict=True)
    )
    order = np.lexsort((-scores, candidate_ids, query_ids))
    order = order[find_run_starts(query_ids[order], candidate_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    query_starts = find_run_starts(query_ids[order])
    order = order[
        concat_ranges(
            query_starts, np.minimum(np.diff(query_starts, append=len(order)), k)
        )
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[order],
            "vec_id": candidate_ids[order],
            "score": scores[order],
        }
    )
