"""Reporting helpers for top-N rankings, totals, dense matrices and single-row summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.frames import get_shuffle_partitions, union_all


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`; each task emits at most `limit` rows."""
    return df.orderBy(*order_by).limit(limit)


def top_n_with_rank(
    df: DataFrame, limit: int, *order_by: Column | str, into: str = "rank"
) -> DataFrame:
    """Return the `top_n` rows with a 1-based rank. The window is applied after the limit."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return top_n(df, limit, *order_by).withColumn(into, rank)


def grand_total(df: DataFrame, measure: str) -> Column:
    """Sum `measure` over all rows in a scalar subquery that reuses the shuffle exchange of `df`."""
    return df.agg(F.sum(measure)).scalar()


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest count; ties sort ascending, nulls last."""
    return F.min_by(
        value_col, F.struct(-F.col(count_col), F.col(value_col).isNull(), value_col)
    )


def densify_matrix(
    cells: DataFrame,
    row_key: str,
    col_key: str,
    measure: str,
    headers: Column | None = None,
) -> DataFrame:
    """Fill the missing (`row_key`, `col_key`) combinations of a long-format matrix with 0.

    `headers` is a short array of `col_key` values. By default the distinct values in `cells` are
    used. Their number is unbounded, so they are hash-bucketed to distribute the cross join.
    """
    rows = cells.select(row_key).distinct()
    if headers is None:
        num_buckets = F.lit(get_shuffle_partitions(cells))
        col_values = cells.select(col_key).dropna().distinct()
        grid = rows.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ).join(
            col_values.withColumn("_share", F.pmod(F.hash(col_key), num_buckets)),
            "_share",
        )
    else:
        grid = rows.withColumn("_headers", headers).withColumn(
            col_key, F.explode("_headers")
        )
    zeros = grid.select(row_key, col_key, F.lit(0).alias(measure))
    return (
        cells.select(row_key, col_key, measure)
        .unionByName(zeros)
        .groupBy(row_key, col_key)
        .agg(F.sum(measure).alias(measure))
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row into exactly one row; empty inputs yield nulls."""
    unioned = union_all(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
