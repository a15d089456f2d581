"""Test document deduplication by key, for key sets below and above the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from casework.llm.documents import (
    document_key,
    select_representative_keys,
    deduplicate_by_keys,
)
from casework.sources.storage import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents
from tests.llm.plans import count_shuffles_with_column

# Each text has two IDs, so deduplication drops exactly half of the keys.
DUPLICATE_PAIR_ROWS = [(i, f"text {i // 2}") for i in range(4_000)]
DEDUPLICATED_ROWS = DUPLICATE_PAIR_ROWS[::2]

# Size threshold that fits a few materialized keys, but not the keys for half of the pairs.
FEW_KEYS_BYTES = 8_000


def materialize_docs_and_members(spark, rows):
    docs = materialize(documents(spark, rows))
    members = docs.select(document_key().alias("key"), F.hash("text").alias("group"))
    return docs, materialize(members)


def test_deduplication_with_small_key_set_does_not_shuffle_text(spark):
    docs, members = materialize_docs_and_members(spark, DUPLICATE_PAIR_ROWS)
    deduplicated = deduplicate_by_keys(
        docs, members, select_representative_keys(members, "group")
    )
    assert count_shuffles_with_column(deduplicated, "text|first") == 0
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == DEDUPLICATED_ROWS
