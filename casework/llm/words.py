"""Vectorized word tokenization for batches of texts within a task.

Delimiters are ASCII characters, which never occur inside a multi-byte UTF-8 sequence. A batch can
therefore be processed as one contiguous byte buffer, without creating a Python object per word.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables applied before splitting on ASCII whitespace.
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch, in order. Text i has `words[bounds[i]:bounds[i + 1]]`."""

    words: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, content = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    content: np.ndarray | bytes, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return values.cast(options=pc.CastOptions(dtype, allow_invalid_utf8=True))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert consecutive group sizes to each element's group index and position in its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def split_words(texts: pa.Array, translation: bytes = LOWER_CASE) -> TokenizedTexts:
    """Apply a byte translation table to non-null texts and split them on ASCII whitespace."""
    content, offsets = flatten_bytes(texts)
    translated = unflatten_bytes(
        content.tobytes().translate(translation), offsets, pa.string()
    )
    parts = pc.ascii_split_whitespace(translated)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return TokenizedTexts(
        parts.values.filter(is_word),
        counts_to_offsets(is_word)[parts.offsets.to_numpy()],
    )
