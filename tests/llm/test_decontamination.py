"""Test phrase and proximity search against reference SQL and a brute-force scan."""

import random

import pytest

from casework.llm import duckdb_sql, positional_index, queries
from casework.llm.__main__ import main
from casework.llm.decontamination import measure_contamination, drop_contaminated
from casework.llm.positional_index import build_index, find_matches
from casework.sources.storage import materialize
from casework.sources.tables import create_small_df
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.made_up import write_tables

ITEMS_SCHEMA = "item_id string, text string"


def test_contamination_matches_sql(spark, odd_corpus):
    report = queries.benchmark_contamination(spark, odd_corpus)
    assert_matches_sql(report, duckdb_sql.CONTAMINATION, odd_corpus)
    assert (
        collect_sorted_rows(report.where("doc_id = 2000"), "n_hit", "n_items")
        == [(120, 2)] * 3
    )


def test_cli_reuses_persisted_index_without_documents_table(
    spark, odd_corpus, tmp_path
):
    benchmark_only_dir = write_tables(
        tmp_path / "later", benchmark=[{"item_id": 1, "text": prose(4, 11)}]
    )
    for tables_dir in (odd_corpus, benchmark_only_dir):
        options = (
            f"--tables {tables_dir} --state {tmp_path}/index --output {tmp_path}/report"
        )
        main(["contamination", *options.split()])
    report = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report.where("contaminated"), "doc_id", "n_hit") == [
        (2_001, 11)
    ]


def find_contaminated_words(doc_words, item_words, window, slop):
    matched_positions = set()
    for window_start in range(max(len(item_words) - window + 1, 1)):
        phrase = item_words[window_start : window_start + window]
        for start in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            candidates = enumerate(doc_words[start : start + len(phrase) + slop], start)
            positions = [
                next((pos for pos, word in candidates if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                matched_positions.update(range(start, positions[-1] + 1))
    return matched_positions


@pytest.mark.parametrize("slop", [0, 2])
def test_spans_match_brute_force_across_segments_and_blocks(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(40)) for _ in range(60)
    ]
    items = {f"item {i}": rng.choices("abcde", k=rng.randint(1, 8)) for i in range(20)}
    docs = documents(
        spark, [(i, ", ".join(words).upper()) for i, words in enumerate(texts)]
    )
    benchmark = create_small_df(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEMS_SCHEMA,
    )
    index = materialize(build_index(docs, segment_bytes=400))
    assert index.select("segment").distinct().count() > 8

    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item_words in items.items():
            positions = find_contaminated_words(words, item_words, 4, slop)
            starts = sorted(pos for pos in positions if pos - 1 not in positions)
            ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
            expected += [(doc_id, item_id, *span) for span in zip(starts, ends)]
    matches = find_matches(index, benchmark, 4, slop, block_bytes=150)
    assert collect_sorted_rows(matches, "doc_id", "item_id", "start", "end") == sorted(
        expected
    )


def test_tokenizes_items_on_executors_and_handles_empty_blocks(spark, monkeypatch):
    index = materialize(build_index(documents(spark, [(1, "x a b c y")])))
    benchmark = create_small_df(
        spark, [("hit", "A, b c"), ("wordless", "?!")], ITEMS_SCHEMA
    )
    # Python workers re-import the module, so the patch only affects the driver.
    monkeypatch.setattr(positional_index, "split_words", None)
    matches = find_matches(index, benchmark, 2, block_bytes=8)
    assert collect_sorted_rows(matches, "doc_id", "item_id", "start", "end") == [
        (1, "hit", 1, 4)
    ]


def test_phrase_does_not_match_across_document_boundaries(spark):
    docs = documents(
        spark, [(1, "x a b"), (2, None), (3, "c y"), (4, "a b c")]
    ).coalesce(1)
    benchmark = create_small_df(spark, [(None, "a b c")], ITEMS_SCHEMA)
    report = measure_contamination(materialize(build_index(docs)), benchmark)
    assert collect_sorted_rows(report) == [
        (1, 3, 0, []),
        (2, 0, 0, []),
        (3, 2, 0, []),
        (4, 3, 3, []),
    ]


def test_deduplicates_lookups_for_repetitive_item_and_document(spark):
    index = materialize(build_index(documents(spark, [(1, "a " * 1_000_000)])))
    report = measure_contamination(
        index, create_small_df(spark, [("x", "a " * 5_000)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(report) == [(1, 1_000_000, 1_000_000, ["x"])]


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    nine_words = " ".join(prose(2).split()[:9])
    benchmark = [("a", prose(3, 10)), ("b", prose(5, 40)), ("c", f"{nine_words} other")]
    clean_docs = drop_contaminated(
        docs, create_small_df(spark, benchmark, ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    expected = [row for row in EDGE_CASE_ROWS if row[1] not in (prose(3), prose(5))]
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == sort_rows(expected)
    assert drop_contaminated(
        docs, create_small_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
