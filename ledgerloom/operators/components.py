"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and even one long chain needs only a logarithmic number of steps in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each linked `node` to the smallest node of its `component`. `edge_list` has two node columns."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    while True:
        edges = stage(
            edges.filter(F.col("node") != F.col("neighbour")).distinct(), "edges"
        )
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        nodes = stage(_neighbourhoods(symmetric_edges), "nodes")
        if nodes.filter(~F.col("in_star")).isEmpty():
            return nodes.select("node", F.col("lowest").alias("component"))
        edges = _small_star(_large_star(edges, nodes))


def _neighbourhoods(symmetric_edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether the node is the centre or a leaf of a star."""
    return symmetric_edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("lowest"),
        ((F.col("node") < F.min("neighbour")) | (F.count("*") == 1)).alias("in_star"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = nodes.select(F.col("node").alias("neighbour"), "lowest")
    return lookup_join(edges, min_neighbours, ["neighbour"]).select(
        "node", F.col("lowest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = stage(
        edges.groupBy("node").agg(F.min("neighbour").alias("lowest")), "lowest"
    )
    rewired_edges = lookup_join(edges, min_neighbours, ["node"]).select(
        "neighbour", "lowest"
    )
    return min_neighbours.union(rewired_edges).toDF("node", "neighbour")
