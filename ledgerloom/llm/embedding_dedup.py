"""Near-duplicate detection for embeddings using an inverted file index with product quantisation (IVF-PQ).

Each unit vector is assigned to its nearest coarse centroid, and its residual is encoded as one byte per subspace.
Each vector probes the inverted lists that could contain a near-duplicate. Candidates are filtered by approximate
distance, computed from lookup tables, then verified by exact cosine similarity. See Jégou, Douze and Schmid,
"Product Quantization for Nearest Neighbor Search" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import lowest_reachable, lengths_to_offsets, parent_indices
from ledgerloom.llm.frames import stage_and_release
from ledgerloom.llm.tiles import Tiles, compare_in_blocks
from ledgerloom.llm.vectors import (
    TILE_VECTORS,
    to_scaled_matrix,
    sample_vectors,
    normalize_rows,
    select_valid_vectors,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import (
    persist_as_table,
    literal_table,
    scratch_scope,
    stage,
)

_LINKS_SCHEMA = "id long, root long, links long"
_CODEBOOK_SIZE = 256
_SAMPLE_ROWS_PER_LIST = 8
_KMEANS_ITERATIONS = 6
# Allows for rounding error in the float32 distance tables.
_DISTANCE_TABLE_TOLERANCE = 1e-4
# Keeps each distance table small enough to stay in the CPU cache during lookups.
_QUERIES_PER_DISTANCE_TABLE = 256
# Each side of a tile holds one block of vectors at this dimension, or up to _MOST_BLOCKS at lower dimensions.
_TILE_DIMENSION, _MOST_BLOCKS = 512, 8
# Target fraction of a tile filled by each group. The headroom means skewed lists rarely need a second tile.
_TILE_FILL_FACTOR = 0.75


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T,
        0,
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(points, range(TILE_VECTORS, len(points), TILE_VECTORS))
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` centroids. The first points are the initial centroids, so the input must be shuffled."""
    centroids = points[:count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser with coarse `centroids` and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> "Quantiser":
        """Fit the coarse centroids and residual codebooks with k-means on a sample of unit vectors."""
        centroids = _fit_kmeans(sample, lists)
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        subvectors = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
        return cls(
            centroids,
            [_fit_kmeans(subvector, _CODEBOOK_SIZE) for subvector in subvectors],
        )

    def _subspaces(
        self, vectors: np.ndarray, home: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        subvectors = np.array_split(
            vectors - self.centroids[home], len(self.codebooks), axis=1
        )
        return zip(subvectors, self.codebooks, strict=True)

    def encode(self, vectors: np.ndarray, reach: float) -> pa.StructArray:
        """Encode unit vectors as index entries.

        Each entry holds the assigned inverted list (`home`), the PQ `codes`, the quantisation `error`, and the
        `lists` to probe: those whose boundary is within distance `reach` of the vector.
        """
        distances = _squared_distances(vectors, self.centroids)
        home = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[home], self.centroids)
        )
        probe_mask = (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * reach * centroid_distances
        )
        codes, squared_error = [], 0
        for subvector, codebook in self._subspaces(vectors, home):
            codes.append(_find_nearest_centroids(subvector, codebook))
            squared_error += ((subvector - codebook[codes[-1]]) ** 2).sum(axis=1)
        columns = {
            "home": pa.array(home),
            "codes": pa.array([row.tobytes() for row in np.array(codes, np.uint8).T]),
            "error": pa.array(np.sqrt(squared_error)),
            "lists": pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)),
                np.nonzero(probe_mask)[1].astype(np.int32),
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def distances(
        self, queries: np.ndarray, home: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances between a list's encoded members (rows) and unquantised queries (columns).

        The lookup tables hold only the cross terms, so the squared norms are added once rather than per subspace.
        """
        squared_norms = sum(
            (codebook**2).sum(axis=1)[code]
            for codebook, code in zip(self.codebooks, codes.T, strict=True)
        )
        factors = [
            (
                -2 * codebook.astype(np.float32),
                np.ascontiguousarray(subvector.T, np.float32),
            )
            for subvector, codebook in self._subspaces(queries, home)
        ]
        squared_distances = squared_norms.astype(np.float32)[:, None] + sum(
            (subvector**2).sum(axis=0) for _, subvector in factors
        )
        for start in range(0, len(queries), _QUERIES_PER_DISTANCE_TABLE):
            query_slice = slice(start, start + _QUERIES_PER_DISTANCE_TABLE)
            cross_terms = 0
            for (codebook, subvector), code in zip(factors, codes.T, strict=True):
                lookup_table = codebook @ subvector[:, query_slice]
                cross_terms += lookup_table.take(code, axis=0)
            squared_distances[:, query_slice] += cross_terms
        return squared_distances


@scratch_scope()
def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    subspaces: int = 8,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find connected components of `embedding` vectors, linking pairs with cosine similarity >= `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (edges to other ids), `component_id` (the smallest id
    in the component) and `kept` (whether `vec_id` equals `component_id`). The quantiser is fitted on at most
    `sample_rows` rows, then used to index all vectors.

    Two linked vectors are at most r apart, so one of them lies within r / 2 of the boundary between their lists.
    Probing uses that radius and the candidate filter allows for quantisation error, so no edge is missed.

    Identical vectors are deduplicated before comparison and weighted by their count. Rows filtered out by
    `select_valid_vectors` have no edges; a null `vec_id` gets a null component and is kept. Rows that share an id
    are represented by their smallest vector in array order and get identical results. Empty input produces
    empty output. Other columns are ignored.
    """
    vectors_df = (
        select_valid_vectors(embeddings)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    digest = F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )
    vectors_df = stage(vectors_df.withColumn("digest", digest), "vectors")
    dedup_aggs = [
        F.min("id").alias("id"),
        F.min("vector").alias("vector"),
        F.count("*").alias("copies"),
    ]
    distinct_df = stage(
        vectors_df.groupBy("digest").agg(*dedup_aggs), "distinct-vectors"
    )
    edges_df = literal_table(embeddings.sparkSession, [], _LINKS_SCHEMA)
    if num_vectors := distinct_df.count():
        sample = normalize_rows(
            to_scaled_matrix(
                sample_vectors(distinct_df, num_vectors, sample_rows, seed)["vector"]
            )
        )
        num_lists = max(
            min(isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST), 1
        )
        # The vector closer to the list boundary finds the pair, so half the maximum distance is enough.
        probe_radius = _cosine_to_distance(threshold) / 2
        edges_df = _find_edges(
            distinct_df.drop("digest"),
            num_vectors,
            Quantiser.fit(sample, num_lists, subspaces),
            threshold,
            probe_radius,
        )

    components_df = stage(
        distinct_df.join(
            edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            connected_components(edges_df.select("id", "root")).withColumnRenamed(
                "node", "id"
            ),
            "id",
            "left",
        )
        .select(
            "digest",
            F.zeroifnull("links") + F.col("copies") - 1,
            F.coalesce("component", "id"),
        )
        .toDF("digest", "links", "root"),
        "outcomes",
    )
    components_by_id_df = lookup_join(
        vectors_df.select(F.col("id").alias("vec_id"), "digest"),
        components_df,
        ["digest"],
    )
    result_df = (
        embeddings.select(F.col("vec_id").cast("long"))
        .join(components_by_id_df, "vec_id", "left")
        .select(
            "vec_id",
            F.zeroifnull("links").alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
    return persist_as_table(result_df, "embedding-components")


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return sqrt(2 - 2 * threshold)


def _find_edges(
    vectors_df: DataFrame,
    num_vectors: int,
    quantiser: Quantiser,
    threshold: float,
    reach: float,
) -> DataFrame:
    """Return the block-local component `root` and edge count (`links`) for each matched `id` in each block.

    Inverted lists are packed into groups sized to fit one tile. A vector is shuffled to a group only once,
    however many of the group's lists it probes.
    """

    @F.arrow_udf("home long, codes binary, error double, lists array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        blocks = (
            batch[start : start + TILE_VECTORS]
            for start in range(0, len(batch), TILE_VECTORS)
        )
        return pa.concat_arrays(
            [
                quantiser.encode(normalize_rows(to_scaled_matrix(block)), reach)
                for block in blocks
            ]
        )

    num_lists, dimension = quantiser.centroids.shape
    tile_rows = TILE_VECTORS * max(min(_TILE_DIMENSION // dimension, _MOST_BLOCKS), 1)
    num_groups = min(ceil(num_vectors / (_TILE_FILL_FACTOR * tile_rows)), num_lists)
    index_df = stage(
        vectors_df.withColumn("entry", encode("vector")).select(
            *vectors_df.columns, "entry.*"
        ),
        "inverted-lists",
    )
    probed_groups = F.array_distinct(
        F.transform("lists", lambda list_id: list_id % num_groups)
    )
    probes_df = index_df.select(
        *vectors_df.columns, "home", "lists", F.explode(probed_groups).alias("group")
    )
    group_list_ids = F.sequence("group", F.lit(num_lists - 1), F.lit(num_groups))
    probes_df = probes_df.withColumn(
        "lists", F.array_intersect("lists", group_list_ids)
    )
    members_df = index_df.withColumn("group", F.col("home") % num_groups)
    compare = partial(_find_tile_edges, quantiser=quantiser, threshold=threshold)
    return stage_and_release(
        compare_in_blocks(
            probes_df, members_df, compare, _LINKS_SCHEMA, F.lit(1 / tile_rows)
        ),
        "links",
    )


def _iter_tile_blocks(
    tiles: Tiles,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]]:
    """Yield size-limited blocks of (probes, probe unit vectors, members) for each inverted list in each tile."""

    def split_into_blocks(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + TILE_VECTORS]
            for start in range(0, len(indices), TILE_VECTORS)
        ]

    for probes, members in tiles:
        queries = normalize_rows(to_scaled_matrix(probes["vector"]))
        member_list_ids = members["home"].to_numpy()
        probe_indices, probed_list_ids = _flatten_probed_lists(probes)
        probes = probes.select(["id", "copies", "home"])
        for list_id in np.unique(member_list_ids):
            for member_rows in split_into_blocks(
                np.flatnonzero(member_list_ids == list_id)
            ):
                member_block = members.take(member_rows)
                for probe_rows in split_into_blocks(
                    probe_indices[probed_list_ids == list_id]
                ):
                    yield probes.take(probe_rows), queries[probe_rows], member_block


def _find_tile_edges(
    tiles: Tiles, quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    for probes, queries, members in _iter_tile_blocks(tiles):
        codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
            len(members), -1
        )
        max_squared_distances = (
            (_cosine_to_distance(threshold) + members["error"].to_numpy()) ** 2
            + _DISTANCE_TABLE_TOLERANCE
        ).astype(np.float32)
        candidate_mask = (
            quantiser.distances(queries, members["home"][0].as_py(), codes)
            <= max_squared_distances[:, None]
        )
        if not candidate_mask.any():
            continue
        member_mask = candidate_mask.any(axis=1)
        probe_mask = candidate_mask.any(axis=0)
        probes = probes.filter(probe_mask)
        members = members.filter(member_mask)
        similarities = (
            normalize_rows(to_scaled_matrix(members["vector"])) @ queries[probe_mask].T
        )
        adjacency = (
            candidate_mask[member_mask][:, probe_mask]
            & (similarities >= threshold)
            & _canonical_pair_mask(probes, members)
        )
        if adjacency.any():
            yield _summarize_edges(adjacency, probes, members)


def _summarize_edges(
    adjacency: np.ndarray, probes: pa.RecordBatch, members: pa.RecordBatch
) -> pa.RecordBatch:
    """Reduce a member-by-probe adjacency matrix to `_LINKS_SCHEMA` rows."""
    member_mask = adjacency.any(axis=1)
    probe_mask = adjacency.any(axis=0)
    adjacency = adjacency[member_mask][:, probe_mask]
    probes = probes.filter(probe_mask)
    members = members.filter(member_mask)
    member_ids = members["id"].to_numpy()
    probe_ids = probes["id"].to_numpy()
    # Near-duplicates form dense clusters. Each id's first edge connects most of them, so few extra edges are needed.
    node_ids = np.concatenate((member_ids, probe_ids))
    first_neighbor_ids = np.concatenate(
        (probe_ids[adjacency.argmax(axis=1)], member_ids[adjacency.argmax(axis=0)])
    )
    ids, roots = lowest_reachable(node_ids, first_neighbor_ids)
    node_indices = np.searchsorted(ids, node_ids)
    member_roots, probe_roots = np.split(roots[node_indices], [len(members)])
    member_indices, probe_indices = np.nonzero(
        adjacency & (member_roots[:, None] != probe_roots)
    )
    ids, roots = lowest_reachable(
        np.append(node_ids, member_ids[member_indices]),
        np.append(first_neighbor_ids, probe_ids[probe_indices]),
    )
    neighbor_counts = np.concatenate(
        (
            adjacency @ probes["copies"].to_numpy(),
            members["copies"].to_numpy() @ adjacency,
        )
    )
    return pa.record_batch(
        {
            "id": ids,
            "root": roots,
            "links": np.bincount(node_indices, neighbor_counts).astype(np.int64),
        }
    )


def _flatten_probed_lists(vectors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the probed `lists` column into parallel arrays of row indices and list ids."""
    return (
        parent_indices(vectors["lists"].value_lengths().to_numpy()),
        vectors["lists"].flatten().to_numpy(),
    )


def _canonical_pair_mask(probes: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    """Return a member-by-probe mask that deduplicates symmetric pairs.

    Vectors that probe each other's lists are compared twice. Keep only the pair whose probe has the smaller id.
    """
    home_list_ids, home_indices = np.unique(
        probes["home"].to_numpy(), return_inverse=True
    )
    member_indices, probed_list_ids = _flatten_probed_lists(members)
    is_probe_home = np.isin(probed_list_ids, home_list_ids)
    is_mutual = np.zeros((len(members), len(home_list_ids)), bool)
    is_mutual[
        member_indices[is_probe_home],
        np.searchsorted(home_list_ids, probed_list_ids[is_probe_home]),
    ] = True
    return ~is_mutual[:, home_indices] | (
        members["id"].to_numpy()[:, None] > probes["id"].to_numpy()
    )
