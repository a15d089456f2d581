"""Connected components of a graph whose nodes lie on a grid and whose edges are short.

Components are first found within square tiles and contracted to one node each. Only edges that
cross a tile boundary remain, and the step repeats with larger tiles. Each task therefore processes
only one tile's remaining edges at a time. A path spanning the whole grid converges in a few
iterations, whereas label propagation would need one iteration per edge.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.sources.storage import checkpoint

# Tiles start 2^8 cells wide, and the width grows by a factor of 2^4 per iteration.
INITIAL_TILE_BITS = 8
TILE_GROWTH_BITS = 4

_POSITION_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` that has an edge to its `root`, the smallest node in its component.

    `edges` has the nodes `from_node` and `to_node` and their non-negative grid positions `from_x`,
    `from_y`, `to_x` and `to_y`.
    """
    contractions = []
    for bits in itertools.chain(
        [INITIAL_TILE_BITS], itertools.repeat(TILE_GROWTH_BITS)
    ):
        tile_coords = {name: F.shiftright(name, bits) for name in _POSITION_COLUMNS}
        edges = checkpoint(edges.withColumns(tile_coords))
        if edges.isEmpty():
            break
        in_same_tile = (F.col("from_x") == F.col("to_x")) & (
            F.col("from_y") == F.col("to_y")
        )
        roots = checkpoint(_find_roots_per_tile(edges.where(in_same_tile)))
        contractions.append(roots)
        cross_tile_edges = _replace_with_roots(
            edges.where(~in_same_tile), "from_node", roots
        )
        edges = _replace_with_roots(cross_tile_edges, "to_node", roots).distinct()

    if not contractions:
        return edges.select(
            F.col("from_node").alias("node"), F.col("to_node").alias("root")
        )
    roots = contractions.pop()
    for finer_roots in reversed(contractions):
        roots = (
            _replace_with_roots(finer_roots, "root", roots)
            .unionByName(roots)
            .distinct()
        )
    return roots


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _find_roots_per_tile(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots(tile: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [tile["from_node"].to_numpy(), tile["to_node"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while not np.array_equal(parent[left], parent[right]):
            lower, higher = np.sort([parent[left], parent[right]], axis=0)
            np.minimum.at(parent, higher, lower)
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        return pa.table({"node": nodes, "root": nodes[parent]})

    return edges.groupBy("from_x", "from_y").applyInArrow(
        find_roots, "node long, root long"
    )
