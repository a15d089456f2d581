"""Test SimHash, the Gray-order index and connected components against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casework.llm import gray_index, queries
from casework.llm.simhash import drop_near_duplicates
from casework.sources.storage import materialize
from casework.sources.tables import read_table, create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def find_all_near_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[left], fingerprints[right]) for left, right in pairs]


def test_simhash_groups_match_brute_force(spark, odd_corpus):
    rows = collect_sorted_rows(
        read_table(spark, odd_corpus, "documents"), "doc_id", "text"
    )
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    roots = find_component_roots(fingerprints, find_all_near_pairs(fingerprints, 3))

    def get_component_id(fingerprint):
        ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if roots[value] == roots[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in doc_fingerprints
    ]
    assert len(set(roots.values())) < len(roots)
    assert collect_sorted_rows(queries.simhash_groups(spark, odd_corpus)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 4), (3, 700), (1, 50), (6, 50)]
)
def test_gray_index_components_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))]
    values += [
        flip_random_bits(value, rng.choice([distance, distance + 1]))
        for value in values
    ]
    values += [flip_random_bits(values[3], rng.randint(1, 2)) for _ in range(300)]
    values = sorted({value - (value >> 63 << 64) for value in values})
    fingerprints_df = materialize(
        create_small_df(spark, [(value,) for value in values], "fingerprint long")
    )
    edges = collect_sorted_rows(
        gray_index.find_near_duplicate_edges(fingerprints_df, distance, block_size)
    )
    assert find_component_roots(values, edges) == find_component_roots(
        values, find_all_near_pairs(values, distance)
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ordered = (
        spark.range(256)
        .orderBy(gray_index.gray_rank(F.shiftleft("id", 56)))
        .toArrow()["id"]
    )
    assert set(np.bitwise_count(np.array(ordered) ^ np.roll(ordered, 1))) == {1}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    near_duplicate = (7, prose(1, 30_000).upper() + " one more word")
    docs = documents(spark, [*EDGE_CASE_ROWS, near_duplicate])
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.exceptAll(docs).isEmpty()
    )
    expected_ids = [None, 7, 1_000, *range(1_003, 1_009), 2_000, 2_001, 2_001]
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
