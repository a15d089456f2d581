"""Shared dataset fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_document_records, prose
from tests.made_up import write_tables

# Synthetic pages: duplicates on either side of the WARC revisit size threshold, plus edge cases.
EDGE_CASE_PAGES = [
    *[(1_000 + i, f"http://example.org/{i}", "é" * 500) for i in range(3)],
    *[(1_010 + i, "http://example.org/small", "x" * 999) for i in range(2)],
    (1_020, None, None),
    (1_021, "", ""),
    (
        1_022,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
]
NEAR_DUPLICATES = [(3_000 + i, prose(6, 600 + 4 * i)) for i in range(12)]
EDGE_CASE_ITEMS = [
    (900, None),
    (901, "?!"),
    (902, "TWO, words"),
    (91, prose(2, 15)),
    (1_000, prose(2)),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write the smallest sample corpus tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        with_samples=True,
        documents=make_document_records(EDGE_CASE_ROWS + NEAR_DUPLICATES),
        pages=[dict(zip(("page_id", "url", "html"), page)) for page in EDGE_CASE_PAGES],
        benchmark=[
            {"item_id": item_id, "text": text} for item_id, text in EDGE_CASE_ITEMS * 2
        ],
        labels=[
            {"doc_id": 1_000},
            {"quality": 1, "toxic": 0},
            {"doc_id": 9_999, "quality": 0},
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    tables = dict.fromkeys(("documents", "pages", "benchmark", "labels"), ())
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), **tables)
