"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.llm.joins import join_lookup, materialize


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace a batch of edges with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], F.col("node"))
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("smallest")),
        ["node"],
        F.col("root"),
    )
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(new_node.alias("node"), F.col("smallest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root, and no root has a root itself."""
    endpoints = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) AS (id, up, down)")
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("up") + F.max("down")).alias("n_roles")
    )
    return role_counts.agg(F.count_if(F.col("n_roles") > 1)).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, root)`` with ``node > root``.

    The smallest node has no row of its own. Large-star and small-star steps alternate (Kiveris et al.,
    2014), so the iteration count is logarithmic in the longest path. Minima are aggregated map-side
    before the shuffle, edges of high-degree nodes are salted, and each iteration is checkpointed.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
