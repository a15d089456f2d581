"""DataFrame helpers for schema validation, unions, and size-based broadcasts and partitioning."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum stored size at which a table may be broadcast or processed by a single task.
SMALL_TABLE_BYTES = 8 * 1024 * 1024


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has duplicate column names."""


def require_columns(rows: DataFrame, required: Iterable[str], table: str) -> None:
    """Fail fast on missing required columns or case-insensitive duplicate column names."""
    columns = rows.columns
    duplicates = [
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"{table} has duplicate columns: {', '.join(duplicates)}")
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_booleans_to_int(rows: DataFrame) -> DataFrame:
    """Cast every boolean column to 1 or 0, preserving nulls."""
    return rows.withColumns(
        {
            name: F.col(name).cast("int")
            for name, dtype in rows.dtypes
            if dtype == "boolean"
        }
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    With a plain projection, predicate pushdown inlines the expression at every reference in a
    later filter, which could parse a message dozens of times. A generator blocks that pushdown.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a scan, or a very large value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether a stored or materialized table fits within `SMALL_TABLE_BYTES`."""
    return estimate_size_bytes(rows) <= SMALL_TABLE_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a stored or materialized table for broadcast if small; otherwise it is shuffled."""
    return F.broadcast(rows) if is_small(rows) else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing this count explicitly to `repartition` prevents AQE from coalescing the partitions.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan that may have too little parallelism to use all cluster cores.

    Useful before expensive per-row work on a single-partition topic or on a few files. Spark
    divides the files into one split per core, but each row group is read by only one split.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    has_low_parallelism = (
        scan.rdd.getNumPartitions() <= cores and len(scan.inputFiles()) < cores
    )
    return scan.repartition(cores) if has_low_parallelism else scan
