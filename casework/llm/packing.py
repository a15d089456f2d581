"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Documents are tokenized once and split only if they exceed the sequence length. Full-length pieces
are already complete sequences and are never shuffled. The rest are partitioned evenly into streams,
and each stream is packed by a single task that keeps a bounded number of sequences open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.documents import sanitised_text
from casework.llm.tasks import map_batches, slice_texts
from casework.llm.tokenizer import ENCODE_BYTES, ID_TYPE, TokenizerFile
from casework.llm.words import (
    counts_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    counts_to_group_indices,
)
from casework.sources.storage import materialize

MAX_OPEN_BINS = 1024

# Target tokens per stream (32 MB of ids). Each stream leaves a few partially filled sequences.
STREAM_TOKENS = 8 * 2**20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """A pool of at most `max_bins` open bins, indexed by free space using a bitset."""

    def __init__(self, capacity: int, max_bins: int):
        self._capacity, self._limit = capacity, max_bins
        self._by_space: dict[int, list[int]] = {}
        self._spaces = 0  # Bit n is set if an open bin has exactly n free slots.
        self._count = 0

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Place an item in the fullest open bin that fits it and return (bin id, offset).

        If none fits, open `new_bin_id`, first closing the fullest bin if the pool is at its limit.
        """
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._count == self._limit:
                self._take(_lowest_set_bit(self._spaces))
            bin_id, free_space = new_bin_id, self._capacity
        if remaining := free_space - length:
            self._by_space.setdefault(remaining, []).append(bin_id)
            self._spaces |= 1 << remaining
            self._count += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._count -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    eos_id: int,
    open_bins: int = MAX_OPEN_BINS,
    stream_tokens: int = STREAM_TOKENS,
) -> DataFrame:
    """Assign each row of `split_into_pieces` a `sequence_id` and an `offset` in that sequence.

    A sequence holds at most `capacity` token ids, contiguous from offset 0. Every input row is
    packed, including duplicates and rows with a null id. Null and empty texts encode to `eos_id`
    alone, other columns are ignored, and empty input produces no rows. Ties between bins go to the
    most recently used one.
    """
    if min(capacity, open_bins, stream_tokens) < 1:
        raise ValueError("capacity, open_bins and stream_tokens must be positive")
    pieces = split_into_pieces(docs, tokenizer, capacity, eos_id)
    # Materialize so the generated ids are stable across task retries. Each sequence inherits the
    # id of its first piece.
    pieces = materialize(
        pieces.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    full_pieces = pieces.where(F.col("length") == capacity).withColumn(
        "offset", F.lit(0).cast("long")
    )
    short_pieces = pieces.where(F.col("length") < capacity)
    n_streams = math.ceil(
        (short_pieces.agg(F.sum("length")).first()[0] or 1) / stream_tokens
    )

    def pack_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        stream = pa.Table.from_batches(batches)
        piece_ids = stream["sequence_id"].to_numpy()
        lengths = stream["length"].to_numpy()
        order = _compute_packing_order(piece_ids, lengths, 2 * open_bins)
        bins = OpenBins(capacity, open_bins)
        placements = np.empty((len(order), 2), np.int64)
        placements[order] = list(
            map(bins.place, lengths[order].tolist(), piece_ids[order].tolist())
        )
        packed = stream.drop_columns("sequence_id").append_column(
            "sequence_id", [placements[:, 0]]
        )
        yield from packed.append_column("offset", [placements[:, 1]]).to_batches()

    stream_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_streams)).cast("int")
    partitioned = short_pieces.repartitionById(n_streams, stream_id)
    return full_pieces.unionByName(
        map_batches(
            partitioned, pack_stream, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
        )
    )


def _compute_packing_order(
    piece_ids: np.ndarray, lengths: np.ndarray, batch_size: int
) -> np.ndarray:
    """Return indices that batch pieces in id order and sort each batch by descending length.

    Placing long pieces first lets short ones fill the remaining gaps.
    """
    id_order = np.argsort(piece_ids)
    return id_order[
        np.lexsort([-lengths[id_order], np.arange(len(id_order)) // batch_size])
    ]


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces of `capacity` tokens.

    The first piece may be shorter. Returns `doc_id`, `piece` (zero-based), `start` (token offset in
    the document), `length` and `ids` (token ids as little-endian unsigned 32-bit integers).
    """
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], ENCODE_BYTES):
                encoded = tokenizer.encode(batch["text"][row_slice])
                ids, offsets = flatten_bytes(
                    pc.binary_join_element_wise(encoded, eos_bytes, b"")
                )
                n_extra_pieces, remainder = np.divmod(
                    np.diff(offsets) // ID_TYPE.itemsize - 1, capacity
                )
                doc_idx, piece_idx = counts_to_group_indices(n_extra_pieces + 1)
                end = remainder[doc_idx] + 1 + piece_idx * capacity
                length = np.minimum(end, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": unflatten_bytes(
                            ids,
                            counts_to_offsets(length) * ID_TYPE.itemsize,
                            pa.binary(),
                        ),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))
    return map_batches(texts, encode_and_split, _PIECE_SCHEMA)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its `ids` and its pieces' `doc_ids` and `offsets`.

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
