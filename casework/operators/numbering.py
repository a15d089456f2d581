"""Distributed, ordered, 1-based row numbering that avoids a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.frames import (
    broadcast_if_small,
    is_small,
    get_shuffle_partitions,
)
from casework.sources.storage import materialize

# Rows that need at most this many copies are replicated within a single task.
MAX_LOCAL_COPIES = 1_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    into: str,
    within: Sequence[str] = (),
    size_into: str | None = None,
) -> DataFrame:
    """Add a 1-based row number, sorted by `order_by`, per group of the non-null `within` columns.

    Rows are range-partitioned, numbered within each partition and materialized. Each partition's
    offset is then derived from the row counts of the preceding partitions. A group, or a run of
    tied rows, may span any number of partitions. `size_into` names an optional group size column.
    """
    sort_key = [*within, *order_by]
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_key, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*within)
    rows_before = F.sum("rows").over(group_window.orderBy("_range")) - F.col("rows")
    offsets = materialize(
        partitioned.groupBy(*within, "_range")
        .agg(F.count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            *within,
            "_range",
            (rows_before - F.col("first_place") + 1).alias("_offset"),
            *([F.sum("rows").over(group_window).alias(size_into)] if size_into else []),
        )
    )
    return (
        partitioned.join(broadcast_if_small(offsets), [*within, "_range"])
        .withColumn(into, F.col("_place") + F.col("_offset"))
        .drop("_range", "_place", "_offset")
    )


def add_list_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    into: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers to a list of values, optimizing for the usual case of a short list.

    The input is materialized to estimate its size. It falls back to the range-partitioned
    `add_row_numbers` only if it is too large for a single task.
    """
    materialized = materialize(df)
    if not is_small(materialized):
        return add_row_numbers(materialized, order_by, into, within)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return materialized.coalesce(1).withColumn(into, row_number.cast("long"))


def repeat_rows(df: DataFrame, count_col: str, into: str) -> DataFrame:
    """Repeat each row of a stored table `count_col` times, numbering the copies from 1 in `into`.

    Rows with a very high repeat count are first split into chunks and distributed across tasks.
    """
    count = F.col(count_col)
    chunks = df.where(count <= MAX_LOCAL_COPIES).withColumns(
        {"_first": F.lit(1), "_last": count}
    )
    skewed = df.where(count > MAX_LOCAL_COPIES)
    if not skewed.isEmpty():
        chunk_size = F.ceil(F.sqrt(count))
        skewed = skewed.withColumn(
            "_first", F.explode(F.sequence(F.lit(1), count, chunk_size))
        )
        skewed = skewed.withColumn(
            "_last", F.least(F.col("_first") + chunk_size - 1, count)
        )
        chunks = chunks.unionByName(
            skewed.repartition(get_shuffle_partitions(df), *skewed.columns)
        )
    copies = chunks.withColumn(into, F.explode(F.sequence("_first", "_last")))
    return copies.drop(count_col, "_first", "_last")
