"""Test encoding, cached token counts and sequence packing against the tokenizer libraries."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casework.llm import queries
from casework.llm.packing import OpenBins, assemble_sequences, pack_documents
from casework.llm.tokenizer import ID_TYPE, TokenizerFile
from casework.sources.storage import materialize
from casework.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    tokenizer_path,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(str(tokenizer_path()))
TOKENIZER = TokenizerFile.read(tokenizer_path())

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "a",
    "Z",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "7",
    "é",
    "×",
    "漢",
    "😀",
]
EDGE_CASE_FRAGMENTS += [
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u0301",
    "\x1c",
    "<|endoftext|>",
    "the",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_to_id_lists(tokenizer, texts):
    buffers = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(buffer, ID_TYPE).tolist() for buffer in buffers]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert encode_to_id_lists(TOKENIZER, texts) == list(map(ids_of, texts))


def test_other_tokenizers_match_reference_libraries(tmp_path):
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    path = tokenizer_path("piece_bpe_32k.model")
    processor = SentencePieceProcessor(str(path))
    assert encode_to_id_lists(TokenizerFile.read(path), texts) == processor.encode(
        texts
    )

    multiword_tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    multiword_tokenizer.add_tokens(["same line"])
    for reference in (
        Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json"))),
        multiword_tokenizer,
    ):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        reference.enable_truncation(4)
        reference.enable_padding(length=4)
        reference.save(str(tmp_path / "own.json"))
        assert (
            encode_to_id_lists(TokenizerFile.read(tmp_path / "own.json"), texts)
            == expected
        )
    with pytest.raises(ValueError, match="not a tokenizer file"):
        TokenizerFile.read(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_counts_match_reference_tokenizer(spark, odd_corpus):
    expected = [
        (doc_id, len((text or "").encode()), count, count > 1024)
        for doc_id, text in collect_sorted_rows(
            read_table(spark, odd_corpus, "documents"), "doc_id", "text"
        )
        for count in [len(ids_of(text))]
    ]
    assert collect_sorted_rows(queries.token_counts(spark, odd_corpus)) == sort_rows(
        expected
    )


def reference_best_fit(lengths, capacity, max_open_bins):
    bins, placements = [], []
    for item_index, length in enumerate(lengths):
        newest_first = bins[::-1]
        if candidate_bins := [
            open_bin for open_bin in newest_first if open_bin[1] + length <= capacity
        ]:
            target_bin = max(candidate_bins, key=lambda open_bin: open_bin[1])
            bins.remove(target_bin)
        else:
            if len(bins) == max_open_bins:
                bins.remove(max(newest_first, key=lambda open_bin: open_bin[1]))
            target_bin = (item_index, 0)
        placements.append(target_bin)
        if target_bin[1] + length < capacity:
            bins.append((target_bin[0], target_bin[1] + length))
    return placements


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_bitset_placement_matches_reference_best_fit(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    assert [*map(bins.place, lengths, range(60))] == reference_best_fit(
        lengths, 12, max_open_bins
    )


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    assert [*map(bins.place, [6, 8, 7, 2], "abcd")] == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
        ("c", 7),
    ]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 2], ID_TYPE)
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_all_pieces_with_near_optimal_sequence_count(spark, odd_corpus):
    rows = collect_sorted_rows(
        read_table(spark, odd_corpus, "documents"), "doc_id", "text"
    )
    packed = queries.sequence_packing(spark, odd_corpus)
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 1024)
    ]
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    lengths = sequence_lengths(packed)
    assert max(lengths) == 1024 and len(lengths) <= 1.03 * sum(lengths) / 1024


def test_assembles_complete_sequences_with_multiple_streams_and_duplicate_rows(spark):
    rng = random.Random(1)
    rows = [(i, " a" * rng.randrange(40)) for i in range(200)] + [(7, "copy")] * 100
    rows += EDGE_CASE_ROWS[:8]
    docs = documents(spark, rows)
    packed = materialize(
        pack_documents(docs, TOKENIZER, 16, 2, open_bins=3, stream_tokens=300)
    )
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sort_rows(
        expected_pieces(rows, 16)
    )
    assert max(sequence_lengths(packed)) == 16
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
