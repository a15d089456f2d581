"""Synthetic test documents and helpers for building tables from them."""

from __future__ import annotations

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.tables import create_small_df

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "score",
    "digest",
    "root",
    "words",
    "original",
    "length",
    "a.b",
)

_SYLLABLES = "ba ko mi ne ra su ti vo wen dor".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate random text with twelve words per line. Different seeds give little overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÄÖ İ ẞ ǅ no\u00a0break\u2028here \x00 \x1c\x85 😀 漢字 end ",
    "before <|endoftext|> after  <|endoftext|>\n\n it's   they'RE.\n\nNext ,!",
    "same line\nsame line\r\n\n \nsame line\n" + "a b c d e f g h " * 3,
    "x" * 5_000,
    prose(1, 30_000),
]

# Edge-case texts, duplicate rows, one id with conflicting texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=1_000),
    *[(2_000, prose(2))] * 3,
    (2_001, prose(3)),
    (2_001, prose(4)),
    (None, prose(2)),
    (None, prose(5)),
    (None, None),
]


def make_document_records(rows) -> list[dict]:
    """Convert (doc_id, text[, lang[, source]]) tuples to document records, adding `n_chars`."""
    return [
        {**dict(zip(COLUMNS, row)), "n_chars": row[1] and len(row[1]) or 0}
        for row in rows
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, with `CONFLICTING_COLUMNS` added."""
    df = create_small_df(spark, make_document_records(rows), SCHEMA).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples sorted in the same order as `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
