"""Encode full texts to token ids with a `tokenizers` (.json) or `sentencepiece` (.model) file.

No special tokens are added, special-token strings in a text get the library's default handling, and
nothing is truncated or padded. Ids are serialised as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from casework.llm.tasks import slice_texts
from casework.llm.words import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Bytes of text to encode per batch. Larger batches have a lower fraction of distinct chunks.
ENCODE_BYTES = 4 * 2**20

# Size limit of a worker's cache of chunks and their ids. The cache is cleared when it is exceeded.
MEMO_BYTES = 16 * 2**20

_BYTES_PER_CALL = 2**13

_EncodeFn = Callable[[Sequence[str]], list[list[int]]]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, shipped with the tasks so they all use the same version."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read a tokenizer file from the driver's local file system."""
        path = Path(path)
        if path.suffix not in LIBRARIES:
            raise ValueError(
                f"{path.name} is not a tokenizer file: {' or '.join(LIBRARIES)}"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the ids: the file, the library and its release."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text, packed into one binary value."""
        return _get_encoder(self)(texts)


@lru_cache(maxsize=1)
def _get_encoder(file: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content, num_threads=1)
        return partial(_encode_in_batches, processor.encode)

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    encoder = partial(_encode_in_batches, encode)
    return (
        _CachingChunkEncoder(encoder)
        if _supports_chunked_encoding(tokenizer)
        else encoder
    )


def _encode_in_batches(encode: _EncodeFn, texts: pa.Array) -> pa.Array:
    """Encode texts in small batches, because the libraries use hundreds of bytes per token."""
    strings = texts.to_numpy(zero_copy_only=False)
    packed = [
        struct.pack(f"<{len(ids)}I", *ids)
        for text_slice in slice_texts(texts, _BYTES_PER_CALL)
        for ids in encode(strings[text_slice].tolist())
    ]
    return pa.array(packed, pa.binary())


class _CachingChunkEncoder:
    """Splits texts at guaranteed byte-level BPE boundaries and encodes only uncached chunks.

    Most chunks are previously seen words, so this is several times faster than encoding the full
    texts and produces the same ids.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        content, text_offsets = flatten_bytes(texts)
        is_boundary = _chunk_boundary_mask(content)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(
            self._ids_of(unflatten_bytes(content, chunk_offsets, pa.string()))
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)], pa.binary()
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, encoding only the cache misses.

        Dictionary encoding preserves first-occurrence order, so new chunks follow the cached ones.
        """
        n_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        all_ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        self._chunks, self._ids = dict_array.dictionary, all_ids
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        return all_ids.take(dict_array.indices[n_cached:])

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _chunk_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level regex splits regardless of context.

    It always splits before: a space or line feed after a visible character, punctuation after a
    letter, and a visible character separated from the previous one by a single line feed.
    """
    is_visible = (content > 0x20) & (content < 0x7F)
    # UTF-8 lead bytes of the two-byte characters U+00C0 to U+07FF, none of which is whitespace.
    is_lead_byte = (content >= 0xC3) & (content <= 0xDF)
    is_visible |= is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    is_line_feed = content == ord("\n")
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    is_punctuation = (
        (content == ord(".")) | (content == ord(",")) | (content == ord("!"))
    )

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_line_feed | (content == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    return is_boundary


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the plain byte-level regex and no rule spans chunks."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _chunk_boundary_mask(
                np.frombuffer(f"#{token.content}".encode(), np.uint8)
            )[2:].any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
