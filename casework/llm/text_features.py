"""Bounded surface features of full texts, for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casework.llm.words import flatten_bytes, split_words

# Each character class yields one feature: its fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_feeds": "\n",
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&^~",
    "markup": "|<>[]{}\\",
}
WORD_SHARES = (
    "short_words",
    "long_words",
    "stutter",
    "repeated_words",
    "repeated_pairs",
)

# The square root of each ratio is also a feature, so a linear model can respond to small values.
SHARES = (*CHARACTER_CLASSES, *WORD_SHARES)
FEATURES = (*SHARES, *(f"root_{name}" for name in SHARES), "length")

SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

# Smoothing terms added to the denominators, to stabilise the ratios of short texts.
PRIOR_BYTES, PRIOR_WORDS = 20, 4

# The length feature is capped at this word count.
LENGTH_CAP_WORDS = 10_000

_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _characters in enumerate(CHARACTER_CLASSES.values(), start=1):
    _CLASS_OF_BYTE[list(_characters.encode())] = _number


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` in [0, 1] per non-null text. An empty text yields all zeros."""
    tokenized = split_words(texts)
    shares = np.column_stack(
        [_character_shares(texts), _word_shares(tokenized.words, tokenized.counts)]
    )
    length = np.log1p(np.minimum(tokenized.counts, LENGTH_CAP_WORDS)) / np.log1p(
        LENGTH_CAP_WORDS
    )
    return np.column_stack([shares, np.sqrt(shares), length])


def _character_shares(texts: pa.Array) -> np.ndarray:
    content, offsets = flatten_bytes(texts)
    classes = np.frombuffer(content.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    ]
    return np.column_stack(counts) / (np.diff(offsets)[:, None] + PRIOR_BYTES)


def _word_shares(words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    text_idx = np.repeat(np.arange(len(n_words)), n_words)
    term_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    word_lengths = pc.binary_length(words).to_numpy()
    bigram_ends = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    bigram_hashes = (
        term_ids[bigram_ends - 1] * 0x9E3779B1 + term_ids[bigram_ends]
    ) & 0xFFFFFFFF
    text_idx_by_feature = (
        text_idx[word_lengths <= SHORT_WORD_BYTES],
        text_idx[word_lengths >= LONG_WORD_BYTES],
        text_idx[bigram_ends[term_ids[bigram_ends] == term_ids[bigram_ends - 1]]],
        _find_repeats(text_idx, term_ids),
        _find_repeats(text_idx[bigram_ends], bigram_hashes),
    )
    counts = [
        np.bincount(indices, minlength=len(n_words)) for indices in text_idx_by_feature
    ]
    return np.column_stack(counts) / (n_words[:, None] + PRIOR_WORDS)


def _find_repeats(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the text index of every 32-bit value that already occurred in the same text."""
    sorted_keys = np.sort(text_idx << 32 | values)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32
