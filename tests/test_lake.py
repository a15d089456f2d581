"""Tests for late data, concurrent streams, compaction and the growth check, on synthetic data."""

import re

import pytest
from pyspark.sql import functions as F
from casework.sources import table_set
from casework.sources.table_set import TableSpec, TableSet
from casework.streaming.feeds import FEEDS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    make_batch_lines,
)

EMPTY_RECORD_TABLES = {feed.records.name: () for feed in FEEDS}
MISMATCHED_DEFENDANT = {"defendant": {"national_id": "000000021"}}


def test_compaction_groups_files_by_date_and_size_without_collecting_paths(
    spark, tmp_path, monkeypatch
):
    tables = TableSet.open(spark, str(tmp_path), [TableSpec("ids", date_column="day")])
    df = spark.range(12).selectExpr(
        "id", "date_add(DATE '2025-03-01', int(id % 3)) AS day"
    )
    for batch_index in range(4):
        tables = tables.append({"ids": df.where(f"id DIV 3 = {batch_index}")}, {})
    [(max_file_bytes,)] = collect_sorted_rows(tables.files("ids").agg(F.max("bytes")))
    original_collect = type(df).collect
    collected_rows = []

    def spy_collect(input_df):
        rows = original_collect(input_df)
        collected_rows.extend(rows)
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", spy_collect)
        compacted = tables.compact(target_bytes=2 * max_file_bytes)
    assert collect_sorted_rows(compacted.files("ids"), "rows") == [(2,)] * 6
    assert_same_rows(compacted.read("ids"), df)
    assert ".parquet" not in str(collected_rows)
    assert compacted.compact(target_bytes=1) is compacted


@pytest.mark.parametrize("date_column", ["day", None])
def test_large_partitions_are_compacted_without_shuffle(
    spark, tmp_path, monkeypatch, date_column
):
    tables = TableSet.open(
        spark, str(tmp_path), [TableSpec("ids", date_column, is_revisable=True)]
    )
    df = spark.range(2_000).selectExpr(
        "id AS line_id",
        "CASE WHEN id < 10 THEN DATE '2025-03-01' WHEN id < 1000 THEN DATE '2025-03-02' END AS day",
        "transform(sequence(1, 400), each -> xxhash64(id, each)) AS noise",
    )
    for batch_index in range(2):
        tables = tables.append({"ids": df.where(f"line_id % 2 = {batch_index}")}, {})
    tables = tables.append(
        {table_set.WITHDRAWN: spark.range(500, 501).toDF("line_id")}, {}
    )
    original_repartition = type(df).repartitionById
    shuffled_row_counts = []

    def spy_repartition(input_df, *args):
        shuffled_row_counts.append(input_df.count())
        return original_repartition(input_df, *args)

    monkeypatch.setattr(type(df), "repartitionById", spy_repartition)
    compacted = tables.compact()
    # Only the small date partition and the one with a withdrawn row are shuffled.
    assert sum(shuffled_row_counts) == (10 + 989 if date_column else 0)
    expected_row_counts = [(10,), (989,), (1_000,)] if date_column else [(1_999,)]
    assert collect_sorted_rows(compacted.files("ids"), "rows") == expected_row_counts
    comparison_columns = ("line_id", "day", F.xxhash64("noise").alias("noise"))
    expected_df = df.where("line_id != 500")
    assert_same_rows(
        compacted.read("ids").select(*comparison_columns),
        expected_df.select(*comparison_columns),
    )
