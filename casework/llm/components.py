"""Connected components of a large, sparse graph that may have high-degree nodes and long paths."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.operators.skew import lookup_join
from casework.sources.storage import materialize


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges from each node to the smallest node in its component.

    Connectivity is preserved. Tasks apply this locally so that dense clusters are emitted as stars.
    """
    nodes, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        lower, higher = np.sort([parent[left], parent[right]], axis=0)
        np.minimum.at(parent, higher, lower)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has non-null endpoints `left` and `right`. In each iteration, every node takes its
    smallest neighbour as its parent, and edges are redirected to their endpoints' parents. This
    halves each path, so the iteration count is logarithmic in path length; the edge count never
    grows. Parents are computed by aggregation and looked up with a broadcast or salted join, so
    high-degree nodes do not cause skew.
    """
    edges = materialize(_orient_edges(edges, F.col("left"), F.col("right")).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("peer").alias("root")))
        edges_with_parents = lookup_join(
            lookup_join(edges.select("node", "peer"), parents, "node"),
            parents.toDF("peer", "peer_root"),
            "peer",
        )
        is_parent_edge = F.col("peer") == F.col("root")
        edges = materialize(
            _orient_edges(
                edges_with_parents,
                F.when(is_parent_edge, F.col("node")).otherwise(F.col("root")),
                F.coalesce("peer_root", "peer"),
                (~is_parent_edge | F.isnotnull("peer_root")).alias("has_moved"),
            )
        )
        if edges.where("has_moved").isEmpty():
            return parents


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    """Direct each edge from the larger `node` to the smaller `peer`, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("peer")
    return edges.where(src != dst).select(*endpoints, *extra_cols)
