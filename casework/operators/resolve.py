"""Deduplication helpers that reduce an entity's records to a single row.

These use aggregates rather than window functions to benefit from map-side partial aggregation:
even a key with a third of all records shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def deduplicate_and_select(df: DataFrame, *columns: str) -> DataFrame:
    """Return the equivalent of `df.distinct().select(*columns)` while shuffling less data.

    Unselected columns are replaced by their SHA-256 digest before the shuffle. Adding 0 to
    floating-point columns normalizes -0 to 0.
    """
    other_cols = [
        (F.col(name) + 0).alias(name) if dtype in ("double", "float") else name
        for name, dtype in df.dtypes
        if name not in columns
    ]
    if not other_cols:
        return df.select(*columns).distinct()
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*other_cols), _FULL_PRECISION_OPTIONS), 256)
    )
    return df.select(*columns, digest.alias("_digest")).distinct().drop("_digest")


def first_non_null(column: str, order_by: Sequence[Column | str]) -> Column:
    """Return an aggregate for the first non-null value of `column`, sorted by `order_by`."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct(*order_by)))


def first_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`."""
    return _reduce_by_key(
        df, key, F.min_by(_non_key_struct(df, key), F.struct(*order_by))
    )


def last_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row according to `order_by`, plus `aggregates` over all its rows."""
    return _reduce_by_key(
        df, key, F.max_by(_non_key_struct(df, key), F.struct(*order_by)), *aggregates
    )


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*[name for name in df.columns if name != key])


def _reduce_by_key(
    df: DataFrame, key: str, row_agg: Column, *aggregates: Column
) -> DataFrame:
    reduced = df.groupBy(key).agg(row_agg.alias("_row"), *aggregates)
    return reduced.select(key, "_row.*", *reduced.columns[2:])
