"""Tests for shuffling and output file counts of large micro-batches. All data is synthetic."""

from casework.operators import frames
from casework.sources import streams
from casework.sources.streams import MicroBatch, MicroBatchTable
from tests.compare import assert_same_rows


def test_large_batch_consolidates_only_sparse_date_partitions(spark, tmp_path):
    day_expr = "date_add(DATE '2025-03-01', CASE id % 1000 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE 0 END)"
    df = spark.range(0, 210_000, 1, 3).selectExpr("id", f"{day_expr} AS day")
    table = MicroBatchTable(spark, str(tmp_path), "day")
    table.append(df, MicroBatch("stream", 0, 210_000))
    assert_same_rows(table.read(), df)
    partition_dirs = sorted(tmp_path.glob("*/day=*"))
    assert [len(list(path.glob("*.zstd.parquet"))) for path in partition_dirs] == [
        3,
        1,
        1,
    ]


def test_large_batch_is_repartitioned_only_if_most_cores_would_be_idle(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", 0)
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, num_cores)
    assert streams.repartition_micro_batch(partitioned_df) is partitioned_df
    assert (
        streams.repartition_micro_batch(
            spark.range(0, 100, 1, 1)
        ).rdd.getNumPartitions()
        == num_cores
    )
