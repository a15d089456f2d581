"""Find and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.documents import exclude_keys
from casework.llm.positional_index import (
    build_index,
    find_matches,
    get_indexed_documents,
)
from casework.sources.storage import materialize

WINDOW_WORDS = 10

_DOCUMENT_JOIN_KEYS = ["segment", "document"]


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and sorted `item_ids` for each indexed document.

    `index` must be materialized. `n_hit` counts the words covered by any span from `find_matches`.
    Null and empty texts have no words, in both the corpus and the benchmark. Duplicate documents
    and documents with a null id are each reported. Duplicate benchmark items count once, and items
    with a null id contribute to `n_hit` but not to `item_ids`. Other columns are ignored. An empty
    benchmark produces no hits, and an empty index produces no rows.
    """
    hits = (
        find_matches(index, benchmark, window, slop)
        .groupBy(*_DOCUMENT_JOIN_KEYS)
        .agg(
            _count_covered_words(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(hits, _DOCUMENT_JOIN_KEYS, "left")
        .select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return rows with no `measure_contamination` hits, preserving all columns and duplicates."""
    index = materialize(build_index(docs))
    indexed_docs = get_indexed_documents(index)
    matches = find_matches(index, benchmark, window, slop)
    return exclude_keys(
        docs, indexed_docs, indexed_docs.join(matches, _DOCUMENT_JOIN_KEYS, "left_semi")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of a document's spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        newly_covered = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("words"), zero.alias("end"))
    return F.aggregate(F.sort_array(spans), initial, merge_span)["words"]
