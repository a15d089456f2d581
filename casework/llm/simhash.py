"""SimHash near-duplicate detection: group documents whose fingerprints differ in a few bits.

Fingerprints are deduplicated first, so any number of exact copies takes a single index entry.
Finding the groups shuffles only fingerprints and keys, never the document text.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casework.llm.components import connected_components
from casework.llm.documents import (
    document_key,
    select_representative_keys,
    deduplicate_by_keys,
)
from casework.llm.gray_index import BLOCK_SIZE, find_near_duplicate_edges
from casework.llm.tasks import apply_text_udf
from casework.llm.words import counts_to_group_indices, split_words
from casework.operators.skew import lookup_join
from casework.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in the XXH64 of more than half of its shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. Shingles are space-joined and weighted
    by frequency. A text with fewer than `shingle_words` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    words, offsets = tokenized = split_words(texts)
    n_shingles = np.maximum(tokenized.counts - shingle_words + 1, tokenized.counts > 0)
    text_idx, positions = counts_to_group_indices(n_shingles)
    starts = offsets[text_idx] + positions
    text_ends = offsets[text_idx + 1]
    parts = [
        words.take(pa.array(starts + step, mask=starts + step >= text_ends))
        for step in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(*parts, " ", null_handling="skip").cast(
        pa.binary()
    )
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(hashes, np.uint64, len(text_idx)).view(np.uint8).reshape(-1, 8)
    )

    # A per-text histogram of each byte takes 8 passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for every row.

    Two rows are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest id in the row's connected component, including its own. Null,
    empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are matched too; a component with only such rows has a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_groups(docs, shingle_words, max_distance, block_size)
    duplicate_groups = (
        members.groupBy("root")
        .agg(F.min("key.doc_id").alias("smallest_id"), F.count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    return lookup_join(members, materialize(duplicate_groups), "root").select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("smallest_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the smaller text hash, then arbitrarily
    among rows with the same id and text.
    """
    members = _assign_groups(docs, shingle_words, max_distance, BLOCK_SIZE)
    return deduplicate_by_keys(
        docs, members, select_representative_keys(members, "root")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root` (the smallest fingerprint in its group)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    fingerprint = apply_text_udf(
        docs.sparkSession,
        lambda texts: compute_fingerprints(texts, shingle_words),
        "long",
    )
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, block_size)
    )
    members = lookup_join(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint"
    )
    return members.withColumn("root", F.coalesce("root", "fingerprint"))
