"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a table of posting lists, each holding one term's positions in one segment. A segment
is a few megabytes of consecutive documents with continuously numbered words. Building the index
therefore needs no shuffle, and the segment size bounds even the most frequent term's posting list.

A search filters the postings to the query terms, groups them by segment and intersects them within
each group. It starts from each phrase's rarest term in the segment, shifts its positions by its
offset in the phrase, and filters these candidates against the other terms by increasing frequency.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII is lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.documents import document_key, sanitised_text
from casework.llm.tasks import map_batches, prepare_workers, slice_by_size, slice_texts
from casework.llm.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    counts_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    counts_to_group_indices,
    split_words,
)
from casework.operators.frames import union_all
from casework.sources.storage import materialize

SEGMENT_BYTES = 16 * 2**20

# Items are broadcast in blocks of about this many bytes of text. Each block needs one index scan.
BLOCK_BYTES = 8 * 2**20

# Approximate number of candidate positions that a task checks per batch.
CANDIDATE_BATCH_SIZE = 2**20

# Sentinel term whose postings mark document starts in a segment. Real words are never empty.
DOCUMENT_START = ""

POSITION_TYPE = np.dtype("<u4")
INDEX_SCHEMA = (
    "segment long, term string, positions binary,"
    " documents array<struct<key: struct<doc_id: long, hash: long>, n_words: long>>"
)
_BLOCK_SCHEMA = (
    "block int, terms array<string>, item_ids array<{}>,"
    " words binary, item binary, first binary, length binary"
)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the postings for every word in `docs`. Save the result as a table before searching.

    `positions` holds ascending little-endian 32-bit integers. The `DOCUMENT_START` row also lists
    the segment's `documents`, including those with no words.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_texts(batch["text"], segment_bytes):
                yield _build_postings(
                    next(segment_ids), batch["key"][row_slice], batch["text"][row_slice]
                )

    texts = docs.select(document_key().alias("key"), sanitised_text().alias("text"))
    return map_batches(texts, index_partition, INDEX_SCHEMA)


def _build_postings(segment: int, keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    tokenized = split_words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
    words = tokenized.words.dictionary_encode()
    term_ids = words.indices.to_numpy().astype(np.int64)
    sorted_entries = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    positions = np.concatenate([tokenized.bounds[:-1], sorted_entries]).astype(
        POSITION_TYPE
    )
    term_counts = np.concatenate([[len(texts)], np.bincount(term_ids)])

    documents = pa.StructArray.from_arrays([keys, tokenized.counts], ["key", "n_words"])
    doc_list_offsets = np.minimum(np.arange(len(term_counts) + 1), 1) * len(documents)
    return pa.record_batch(
        {
            "segment": np.full(len(term_counts), segment),
            "term": pa.concat_arrays([pa.array([DOCUMENT_START]), words.dictionary]),
            "positions": unflatten_bytes(
                positions,
                counts_to_offsets(term_counts) * positions.itemsize,
                pa.binary(),
            ),
            "documents": pa.ListArray.from_arrays(doc_list_offsets, documents),
        }
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return `segment`, `document` (index in the segment), `key` and `n_words` per indexed row."""
    exploded = index.select(
        "segment", F.posexplode("documents").alias("document", "entry")
    )
    return exploded.select("segment", "document", "entry.*")


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window_size: int,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search a saved index for passages that match sliding windows of the `items`.

    Each item has an `item_id` and a `text`. A window is `window_size` consecutive words of an item,
    or the whole item if it is shorter and has at least one word. It matches where a document has
    its words in order, with at most `slop` intervening words in total; 0 matches exact phrases.

    Returns `segment`, `document`, `doc_id`, `item_id` and the zero-based word range [`start`,
    `end`). Adjacent or overlapping matches for the same item text are merged into one passage.
    """
    if window_size < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")
    items = materialize(
        items.select("item_id", sanitised_text().alias("text")).distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).cast("int")

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block_batches := list(batches):
            yield _serialise_block(pa.Table.from_batches(block_batches), window_size)

    partitioned = items.withColumn("block", block_col).repartitionById(
        n_blocks, "block"
    )
    schema = _BLOCK_SCHEMA.format(dict(items.dtypes)["item_id"])
    blocks = materialize(map_batches(partitioned, serialise_partition, schema))
    return union_all(
        _search_block(index, blocks.where(F.col("block") == block_id), slop)
        for block_id in range(n_blocks)
    )


def _serialise_block(items: pa.Table, window_size: int) -> pa.RecordBatch:
    """Serialise a block of items to one row: its `terms` in id order and its `_Windows` arrays."""
    tokenized = split_words(
        items["text"].combine_chunks(), LOWER_CASE_WITHOUT_PUNCTUATION
    )
    terms = pa.concat_arrays(
        [pa.array([DOCUMENT_START]), tokenized.words]
    ).dictionary_encode()
    words = terms.indices.to_numpy()[1:]
    item_idx, starts, lengths = _distinct_windows(words, tokenized.counts, window_size)
    list_cols = {
        "terms": terms.dictionary,
        "item_ids": items["item_id"].combine_chunks(),
    }
    binary_cols = {"words": words, "item": item_idx, "first": starts, "length": lengths}
    return pa.record_batch(
        {
            "block": items["block"].combine_chunks()[:1],
            **{
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in list_cols.items()
            },
            **{
                name: [arr.astype(POSITION_TYPE).tobytes()]
                for name, arr in binary_cols.items()
            },
        }
    )


def _distinct_windows(
    words: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each item's windows, deduplicated so repetitive items do not multiply matches."""
    item_idx, offsets = counts_to_group_indices(
        np.maximum(counts - size + 1, counts > 0)
    )
    starts = counts_to_offsets(counts)[item_idx] + offsets
    lengths = np.minimum(counts, size)[item_idx]
    window_terms = [words[starts + np.minimum(i, lengths - 1)] for i in range(size)]
    rows = np.column_stack([item_idx.astype(words.dtype), *window_terms])
    _, unique_idx = np.unique(rows, axis=0, return_index=True)
    return item_idx[unique_idx], starts[unique_idx], lengths[unique_idx]


@dataclass(frozen=True)
class _Windows:
    """The query windows for a block of items. Terms are integer ids, and 0 is `DOCUMENT_START`."""

    item_ids: pa.Array
    words: np.ndarray  # Concatenated term ids of all items.
    item: (
        np.ndarray
    )  # Per-window arrays: item index, start offset in `words`, and length.
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def read(cls, block: DataFrame) -> _Windows:
        """Deserialise a stored block. `block` is empty if no items were assigned to it."""
        table = block.select("item_ids", "words", "item", "first", "length").toArrow()
        item_ids, *binary_cols = (column.combine_chunks() for column in table.columns)
        arrays = (
            flatten_bytes(col)[0].view(POSITION_TYPE).astype(np.int64)
            for col in binary_cols
        )
        return cls(item_ids.flatten(), *arrays)

    def of_equal_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of equal-length windows as (item indices, term id matrix).

        The matrix has one row per window.
        """
        for length in np.unique(self.length):
            window_idx = np.flatnonzero(self.length == length)
            for row_slice in slice_by_size(
                self.length[window_idx], CANDIDATE_BATCH_SIZE
            ):
                word_idx = self.first[window_idx[row_slice], None] + np.arange(length)
                yield self.item[window_idx[row_slice]], self.words[word_idx]


def _search_block(index: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    spark = index.sparkSession
    windows = _Windows.read(block)
    n_terms = windows.words.max(initial=0) + 1
    terms = block.select(F.posexplode("terms").alias("number", "term"))
    id_type = block.schema["item_ids"].dataType.elementType.simpleString()
    broadcast_windows = spark.sparkContext.broadcast(windows)

    def search_segment(postings: pa.Table) -> pa.Table:
        return _Segment(postings, n_terms).passages(broadcast_windows.value, slop)

    prepare_workers(spark)
    schema = "segment long, document int, doc_id long, item_id {}, start long, end long"
    return (
        index.join(F.broadcast(terms), "term")
        .drop("term")
        .groupBy("segment")
        .applyInArrow(search_segment, schema.format(id_type))
    )


class _Segment:
    """One segment's postings for the query terms, encoded as sorted `term << 32 | position`."""

    def __init__(self, postings: pa.Table, n_terms: int):
        postings = postings.sort_by("number")
        self._number = postings["segment"][0].as_py()
        self._doc_ids = pc.struct_field(
            postings["documents"][0].values, ["key", "doc_id"]
        )
        position_bytes, offsets = flatten_bytes(postings["positions"].combine_chunks())
        self._sizes = np.zeros(n_terms, np.int64)
        self._sizes[postings["number"].to_numpy()] = (
            np.diff(offsets) // POSITION_TYPE.itemsize
        )
        self._firsts = counts_to_offsets(self._sizes)
        self._positions = position_bytes.view(POSITION_TYPE).astype(np.int64)
        entries = np.repeat(np.arange(n_terms) << 32, self._sizes) | self._positions
        self._entries = np.append(entries, np.iinfo(np.int64).max)
        self._starts = self._positions[: self._sizes[0]]

    def passages(self, windows: _Windows, slop: int) -> pa.Table:
        """Return the `find_matches` rows for this segment."""
        matches = [np.empty((4, 0), np.int64)]
        for items, terms in windows.of_equal_length():
            min_freq = self._sizes[terms].min(axis=1)
            items, terms, min_freq = (
                arr[min_freq > 0] for arr in (items, terms, min_freq)
            )
            for row_slice in slice_by_size(min_freq * (slop + 1), CANDIDATE_BATCH_SIZE):
                row_idx, start, last = self._occurrences(terms[row_slice], slop)
                doc_idx, end_doc_idx = (
                    np.searchsorted(self._starts, [start, last], side="right") - 1
                )
                spans = np.stack([items[row_slice][row_idx], doc_idx, start, last + 1])
                matches.append(_merge_spans(spans[:, doc_idx == end_doc_idx]))
        item_idx, doc_idx, start, end = _merge_spans(np.concatenate(matches, axis=1))
        return pa.table(
            {
                "segment": np.full(len(item_idx), self._number),
                "document": doc_idx.astype(np.int32),
                "doc_id": self._doc_ids.take(doc_idx),
                "item_id": windows.item_ids.take(item_idx),
                "start": start - self._starts[doc_idx],
                "end": end - self._starts[doc_idx],
            }
        )

    def _occurrences(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return the row index and first and last positions of each match of a row in `terms`."""
        rarest_offsets, *other_offsets = np.argsort(self._sizes[terms], axis=1).T
        rarest_terms = terms[np.arange(len(terms)), rarest_offsets]
        row_idx, posting_idx = counts_to_group_indices(self._sizes[rarest_terms])
        start = (
            self._positions[self._firsts[rarest_terms[row_idx]] + posting_idx]
            - rarest_offsets[row_idx]
        )
        for offsets in other_offsets:
            expected = start + offsets[row_idx]
            has_term = (
                self._next(terms[row_idx, offsets[row_idx]], expected - slop)
                <= expected + slop
            )
            row_idx = row_idx[has_term]
            start = start[has_term]
        if not slop:
            return row_idx, start, start + len(other_offsets)

        # All terms are within range. Verify their order from each possible start position.
        row_idx = np.repeat(row_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        last = start - 1
        for offset in range(terms.shape[1]):
            last = self._next(terms[row_idx, offset], last + 1)
            within_slop = last <= start + offset + (slop if offset else 0)
            row_idx = row_idx[within_slop]
            start = start[within_slop]
            last = last[within_slop]
        return row_idx, start, last

    def _next(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`.

        If there is none, the result is greater than every valid position.
        """
        search_keys = terms << 32 | np.maximum(min_positions, 0)
        return self._entries[np.searchsorted(self._entries, search_keys)] - (
            terms << 32
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans for the same item and document.

    Each column of `spans` is one (item, document, start, end) span.
    """
    if not spans.size:
        return spans
    item_idx, doc_idx, start, end = spans[:, np.lexsort([spans[2], spans[0]])]
    running_max_end = np.maximum.accumulate(item_idx << 32 | end)
    is_new_group = ((item_idx << 32 | start)[1:] > running_max_end[:-1]) | (
        doc_idx[1:] != doc_idx[:-1]
    )
    group_starts = np.flatnonzero(np.concatenate([[True], is_new_group]))
    merged_ends = np.maximum.reduceat(end, group_starts)
    return np.stack(
        [
            item_idx[group_starts],
            doc_idx[group_starts],
            start[group_starts],
            merged_ends,
        ]
    )
