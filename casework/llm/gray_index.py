"""Link 64-bit fingerprints within a Hamming distance using a Gray-order hierarchical index.

When sorted by Gray code rank, adjacent fingerprints share most of their leading bits, even across
prefix boundaries. Consecutive runs form the nodes of a tree, and each node stores the bits common
to all its descendants. A search accumulates differing bits as it descends and prunes a subtree
once the distance limit is exceeded (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", EDBT 2015).

The sorted fingerprints are split into equal-sized blocks, regardless of skew. The levels above
the blocks are DataFrames traversed with joins; the levels inside a block are built and searched
within a task.

If two fingerprints differ in d bits, one half contains at most d // 2 of them. The index therefore
uses two trees, one led by each half, and each allows only that many differences in its leading
half. No matches are lost, and at d = 3 a block is paired with about log n others, not log^3 n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.components import reduce_to_star_edges
from casework.llm.tasks import map_batches
from casework.operators.numbering import add_row_numbers
from casework.sources.storage import materialize

BLOCK_SIZE = 4096

# Log2 of the tree fanout above the blocks (where each level costs a join) and within them.
UPPER_FANOUT_BITS = 4
LOWER_FANOUT_BITS = 2

# Fingerprints searched at once. A search holds at most this many times `BLOCK_SIZE` branches.
PROBES_PER_SEARCH = 512

_HALF_WORD_BITS = 32

_Tree = list[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (`left`, `right`) edges that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within `max_distance` bits.
    `fingerprints` must be materialized, with distinct, non-null longs in its `fingerprint` column.
    """
    blocks = materialize(_build_blocks(fingerprints, block_size))
    max_block_id = blocks.agg(F.max("node")).first()[0] or 0
    pairs = _find_candidate_block_pairs(
        blocks.drop("members"), max_block_id, max_distance
    )
    for side in ("left", "right"):
        members = blocks.select("tree", "node", "members").toDF(
            "tree", side, f"{side}_members"
        )
        pairs = pairs.join(members, ["tree", side])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, left, right in zip(*batch.columns):
                indexed, probes = (
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                )
                edges = _find_block_edges(indexed, probes, max_distance)
                if edges.size:
                    edges = (
                        (edges << _HALF_WORD_BITS | edges >> _HALF_WORD_BITS)
                        if tree.as_py()
                        else edges
                    )
                    yield pa.record_batch(
                        list(edges.astype(np.int64)), names=["left", "right"]
                    )

    pairs = pairs.select("tree", "left_members", "right_members")
    return map_batches(pairs, find_edges, "left long, right long")


def gray_rank(bits: Column) -> Column:
    """Return the rank of a 64-bit word in the reflected Gray code, which is cyclic."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _build_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group fingerprints into blocks keyed by `tree` and `node`.

    Each block holds its `members` in Gray order and their bitwise AND (`in_all`) and OR (`in_any`).
    """
    original = F.col("fingerprint")
    swapped = F.shiftleft(original, _HALF_WORD_BITS).bitwiseOR(
        F.shiftrightunsigned(original, _HALF_WORD_BITS)
    )
    entries = fingerprints.select(
        F.posexplode(F.array(original, swapped)).alias("tree", "bits")
    )
    ranked = entries.withColumn("rank", gray_rank(F.col("bits")))
    return (
        add_row_numbers(ranked, ["rank"], "place", within=["tree"])
        .groupBy("tree", F.expr(f"(place - 1) DIV {block_size}").alias("node"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "bits")))["bits"].alias(
                "members"
            ),
            F.bit_and("bits").alias("in_all"),
            F.bit_or("bits").alias("in_any"),
        )
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, max_block_id: int, max_distance: int
) -> DataFrame:
    """Return the block pairs `left` <= `right` in each `tree` that its upper levels cannot prune.

    Both sides descend from the root together. Two nodes differ in a bit if it is set in all members
    of one and no members of the other, so a pair's distance never decreases with depth.
    """
    diff_bits = (F.col("left_all").bitwiseAND(F.bitwise_not("right_any"))).bitwiseOR(
        F.col("right_all").bitwiseAND(F.bitwise_not("left_any"))
    )
    is_candidate = (F.bit_count(diff_bits) <= max_distance) & (
        F.bit_count(F.shiftrightunsigned(diff_bits, _HALF_WORD_BITS))
        <= max_distance // 2
    )
    pairs = (
        blocks.where("node = 0")
        .select("tree", "node", "node")
        .toDF("tree", "left", "right")
    )
    for shift in reversed(range(0, max_block_id.bit_length(), UPPER_FANOUT_BITS)):
        level = (
            blocks.groupBy("tree", F.shiftright("node", shift).alias("node"))
            .agg(F.bit_and("in_all"), F.bit_or("in_any"))
            .withColumn("parent", F.shiftright("node", UPPER_FANOUT_BITS))
        )
        pairs = pairs.toDF("tree", "left_parent", "right_parent")
        for side in ("left", "right"):
            children = level.toDF(
                "tree", side, f"{side}_all", f"{side}_any", f"{side}_parent"
            )
            pairs = pairs.join(children, ["tree", f"{side}_parent"])
        pairs = pairs.where(is_candidate & (F.col("left") <= F.col("right")))
        pairs = pairs.select("tree", "left", "right")
    return pairs


def _find_block_edges(
    indexed: np.ndarray, probes: np.ndarray, max_distance: int
) -> np.ndarray:
    tree = _build_tree(indexed)
    edge_batches = [
        reduce_to_star_edges(
            _search_tree(tree, probes[start : start + PROBES_PER_SEARCH], max_distance)
        )
        for start in range(0, len(probes), PROBES_PER_SEARCH)
    ]
    return reduce_to_star_edges(np.concatenate(edge_batches, axis=1))


def _build_tree(members: np.ndarray) -> _Tree:
    """Build the (masks, patterns) for each tree level, root first.

    A node's mask selects the bits common to its members that no ancestor's mask already covers.
    """
    and_bits = or_bits = members
    shared_mask = ~np.zeros_like(members)
    levels = []
    while len(and_bits) > 1:
        offsets = np.arange(0, len(and_bits), 1 << LOWER_FANOUT_BITS)
        parent_and_bits = np.bitwise_and.reduceat(and_bits, offsets)
        or_bits = np.bitwise_or.reduceat(or_bits, offsets)
        parent_shared_mask = ~(parent_and_bits ^ or_bits)
        inherited_mask = parent_shared_mask[
            np.arange(len(and_bits)) >> LOWER_FANOUT_BITS
        ]
        levels.append((shared_mask & ~inherited_mask, and_bits))
        and_bits = parent_and_bits
        shared_mask = parent_shared_mask
    return [(shared_mask, and_bits), *reversed(levels)]


def _search_tree(tree: _Tree, probes: np.ndarray, max_distance: int) -> np.ndarray:
    """Search breadth-first and return the matching (probe, member) pairs as a 2 x N array."""
    nodes = np.zeros(len(probes), np.int64)
    diff_bits = np.zeros_like(probes)
    for masks, patterns in tree:
        children = (nodes[:, None] << LOWER_FANOUT_BITS) + np.arange(
            1 << LOWER_FANOUT_BITS
        )
        diff_bits = diff_bits[:, None] | (
            (probes[:, None] ^ patterns.take(children, mode="clip"))
            & masks.take(children, mode="clip")
        )
        branch_indices, child_indices = np.nonzero(
            (children < len(masks))
            & (np.bitwise_count(diff_bits) <= max_distance)
            & (np.bitwise_count(diff_bits >> _HALF_WORD_BITS) <= max_distance // 2)
        )
        probes = probes[branch_indices]
        nodes = children[branch_indices, child_indices]
        diff_bits = diff_bits[branch_indices, child_indices]
    return np.stack([probes, probes ^ diff_bits])
