"""Test nearest-neighbour search and embedding deduplication against the full cosine similarity matrix."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import embedding_dedup, neighbours
from ledgerloom.llm.arrays import lowest_reachable
from ledgerloom.llm.embedding_dedup import Quantiser, embedding_components
from ledgerloom.llm.neighbours import Forest, nearest_neighbours
from ledgerloom.llm.queries import (
    embedding_duplicates,
    embedding_neighbours,
    read_corpus_table,
)
from ledgerloom.llm.vectors import normalize_rows
from tests.llm.support import create_embeddings_df, connected_components
from tests.support import track_shuffle_bytes

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0, 0.0, 0.0],
]


def generate_clustered_vectors(seed, rows=1500, dimension=32):
    """Generate synthetic vectors: a third in one large cluster and the rest in small ones, with some duplicates."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(rows // 5, size=rows) * (np.arange(rows) % 3 > 0)
    centres = rng.normal(size=(rows // 5, dimension))[cluster_ids]
    vectors = (
        centres + rng.normal(size=centres.shape) * rng.uniform(0.1, 0.35, (rows, 1))
    ).astype(np.float32)
    vectors[100:130] = vectors[99]
    return vectors.astype(float)


def pairwise_cosine_similarities(vectors):
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(cosines, -2)
    return cosines


def assert_accurate_neighbours(result, vectors, query_ids):
    cosines = pairwise_cosine_similarities(vectors)
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    assert (
        np.mean(
            [row.score >= np.sort(cosines[row.query_id])[-5] - 1e-12 for row in rows]
        )
        >= 0.9
    )


def expected_groups(vectors):
    adjacency = pairwise_cosine_similarities(vectors) >= 0.95
    components = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (index, adjacency[index].sum(), root, index == root)
        for index, root in components.items()
    ]


def test_sample_queries_match_brute_force(spark, large_dir):
    df = read_corpus_table(spark, large_dir, "embeddings").orderBy("vec_id")
    vectors = np.array([row.embedding for row in df.collect()])
    assert_accurate_neighbours(
        embedding_neighbours(spark, large_dir), vectors, range(0, len(vectors), 50)
    )
    assert sorted(embedding_duplicates(spark, large_dir).collect()) == expected_groups(
        vectors
    )


def test_recall_with_undersampled_trees_and_tiled_leaves(spark_at_scale, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 64)
    vectors = generate_clustered_vectors(1)
    df = create_embeddings_df(spark_at_scale, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), leaf_rows=16, sample_rows=200
    )
    assert_accurate_neighbours(result, vectors, range(0, len(vectors), 10))


def test_forest_traversal_starts_at_query_leaves_and_visits_each_leaf_once():
    vectors = normalize_rows(generate_clustered_vectors(2))
    forest = Forest.fit(vectors[:100], trees=3, depth=5, seed=0)
    visited = list(forest.walk(vectors[700]))
    assert (
        sorted(visited[:3]) == sorted(forest.leaves(vectors)[700])
        and len(visited) == len(set(visited)) == 3 * 2**5
    )


def test_nearest_neighbours_handles_edge_case_rows(spark):
    rows = [(index, [2.0, 0.0]) for index in range(1, 7)]
    rows += [(7, [0.0, 1.0]), (7, [0.0, 1.0]), (8, [3.0, 4.0]), (None, [0.0, 1.0])]
    df = create_embeddings_df(
        spark, rows + list(enumerate(INVALID_VECTORS, 20))
    ).withColumn("id", F.lit("mine"))
    result = nearest_neighbours(df, df.filter("vec_id NOT BETWEEN 2 AND 5"), k=2)
    assert sorted(result.collect()) == [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (6, 1, 1, 1),
        (6, 2, 2, 1),
        (7, 1, 8, 0.8),
        (7, 2, 1, 0),
        (8, 1, 7, 0.8),
        (8, 2, 1, 0.6),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_empty_or_single_row_input_has_no_matches(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert nearest_neighbours(df, df).collect() == []
    assert embedding_components(df).collect() == [(1, 0, 1, True)] * len(rows)


def test_finds_edges_near_threshold_in_skewed_inverted_list(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 64)
    vectors = generate_clustered_vectors(3)
    result = embedding_components(
        create_embeddings_df(spark_at_scale, enumerate(vectors.tolist())),
        sample_rows=400,
    )
    assert sorted(result.collect()) == expected_groups(vectors)


def test_finds_edges_when_most_dimensions_are_constant(spark):
    low_dim_vectors = np.random.default_rng(5).normal(size=(300, 3)).astype(np.float32)
    vectors = np.pad(low_dim_vectors, ((0, 0), (0, 253))).astype(float)
    result = embedding_components(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert sorted(result.collect()) == expected_groups(vectors)


def test_lookup_table_distances_are_within_quantisation_error():
    vectors = normalize_rows(generate_clustered_vectors(4))
    quantiser = Quantiser.fit(vectors[:600], lists=1, subspaces=8)
    entries = quantiser.encode(vectors[600:], reach=0).to_pylist()
    estimated = np.sqrt(
        quantiser.distances(
            vectors[:50], 0, np.array([list(entry["codes"]) for entry in entries])
        )
    )
    errors = np.array([[entry["error"]] for entry in entries])
    assert (
        np.abs(estimated - np.sqrt(2 - 2 * vectors[600:] @ vectors[:50].T))
        <= errors + 1e-4
    ).all()
    assert errors.mean() < 0.4


def test_lookup_table_distances_match_decoded_vectors_with_bounded_memory():
    queries = normalize_rows(generate_clustered_vectors(8, rows=3001))
    quantiser = Quantiser.fit(queries[:600], lists=3, subspaces=5)
    codes = np.random.default_rng(8).integers(256, size=(200, 5), dtype=np.uint8)
    tracemalloc.start()
    try:
        actual = quantiser.distances(queries, 2, codes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    residuals = np.hstack(
        [
            codebook[code]
            for codebook, code in zip(quantiser.codebooks, codes.T, strict=True)
        ]
    )
    expected = [
        ((queries - decoded) ** 2).sum(axis=1)
        for decoded in quantiser.centroids[2] + residuals
    ]
    assert np.abs(actual - expected).max() < 1e-5
    assert peak_bytes < 2 * actual.nbytes


def test_counts_near_duplicate_edges_without_materialising_all_pairs(monkeypatch):
    vectors = generate_clustered_vectors(6, rows=900)
    edge_counts = []
    quantiser = Quantiser.fit(normalize_rows(vectors), lists=1, subspaces=8)
    entries = pa.RecordBatch.from_struct_array(
        quantiser.encode(normalize_rows(vectors), reach=0)
    ).to_pydict()
    tile = pa.record_batch(
        entries | {"id": range(900), "vector": vectors.tolist(), "copies": [1] * 900}
    )

    def spy_lowest_reachable(src_ids, dst_ids):
        edge_counts.append(len(src_ids))
        return lowest_reachable(src_ids, dst_ids)

    monkeypatch.setattr(embedding_dedup, "lowest_reachable", spy_lowest_reachable)
    (actual,) = embedding_dedup._find_tile_edges(
        [(tile, tile)], quantiser, threshold=0.95
    )
    expected = [row[:3] for row in expected_groups(vectors) if row[1]]
    assert [
        (row["id"], row["links"], row["root"]) for row in actual.to_pylist()
    ] == expected
    assert max(edge_counts) < sum(degree for _, degree, _ in expected) / 4


def test_vectors_are_not_shuffled_once_per_probed_list(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 64))
    vectors[:500] = vectors[500:1000] + 0.3 * rng.normal(size=(500, 64))
    vectors = vectors.astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    session = spark.newSession()
    # With too few partitions, shuffle compression would mask replicated vectors.
    session.conf.set("spark.sql.shuffle.partitions", "64")
    with track_shuffle_bytes(session) as shuffle_bytes:
        result = embedding_components(
            create_embeddings_df(
                session, [*rows, rows[0], (None, rows[0][1]), (3000, None)]
            )
        )
    expected = expected_groups(vectors.astype(float))
    assert Counter(result.collect()) == Counter(
        [*expected, expected[0], (None, 0, None, True), (3000, 0, 3000, True)]
    )
    assert max(shuffle_bytes) < 4 * vectors.nbytes


def test_embedding_components_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [5.0, 1.0]),
        (3, [5.0, 1.0]),
        (4, [5.0, 2.0]),
        (5, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = create_embeddings_df(
        spark, rows + list(enumerate(INVALID_VECTORS * 2, 20))
    ).withColumn("kept", F.lit("mine"))
    expected = [(1, 2, 1, True)] * 2
    expected += [
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 2, 1, False),
        (5, 0, 5, True),
        (None, 0, None, True),
    ]
    expected += [
        (index, 0, index, True) for index in range(20, 20 + 2 * len(INVALID_VECTORS))
    ]
    assert Counter(embedding_components(df).collect()) == Counter(expected)
