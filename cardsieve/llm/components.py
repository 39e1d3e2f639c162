"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count. Each is a map-side aggregation and a lookup join that salts
high-degree nodes, so a node's neighbours never have to be collected in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from cardsieve.operators.joins import lookup_join
from cardsieve.workspace import checkpoint, materialise_as_parquet

_EDGES_PER_TASK = 2_000_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two integer columns. Direction, duplicate edges and self-loops are ignored.
    """
    pairs = raw_edges.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = materialise_as_parquet(edges.distinct(), "edges")
    parallelism = raw_edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _EDGES_PER_TASK)
    while True:
        neighbour_bounds = checkpoint(
            edges.union(edges.select("other", "node"))
            .groupBy("node")
            .agg(
                least("node", F.min("other")).alias("root"),
                F.max("other").alias("highest"),
            )
            .coalesce(num_partitions)
        )
        # The graph has converged to a set of stars once every non-root node has one neighbour.
        if neighbour_bounds.filter("root < node AND root < highest").isEmpty():
            return neighbour_bounds.select("node", "root")
        edges = _small_star(_large_star(edges, neighbour_bounds), num_partitions)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find and return each node's smallest reachable node."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _large_star(edges: DataFrame, neighbour_bounds: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = neighbour_bounds.select(col("node").alias("other"), "root")
    joined = lookup_join(edges, min_neighbours, "other", spread_by="node")
    return joined.select("node", col("root").alias("other"))


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("other").alias("root")).coalesce(num_partitions)
    )
    new_edges = lookup_join(
        edges, min_neighbours, "node", spread_by="other"
    ).selectExpr("IF(other = root, node, other) AS node", "root AS other")
    return checkpoint(new_edges.distinct().coalesce(num_partitions))
