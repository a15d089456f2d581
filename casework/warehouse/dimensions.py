"""Build the twelve dimensions. Keys depend only on the data, so they are stable across reruns."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.dates import day_name, month_name
from casework.operators.frames import union_all
from casework.operators.keys import HashedSurrogateKey
from casework.operators.numbering import add_list_positions
from casework.sources.records import Records
from casework.sources.storage import materialize
from casework.warehouse import layout, people
from casework.warehouse.layout import Dimension, ForeignKey

_ENTRY_TYPES = {"day": "date", "value": "string", "qualifier": "string"}


def get_source_attributes(*dimensions: Dimension) -> list[str]:
    """Return the case attributes used to populate the given dimensions."""
    return [name for key in _get_foreign_keys(dimensions) for name in key.attributes]


def assign_surrogate_keys(
    cases_df: DataFrame,
    dimensions: Sequence[Dimension],
    existing_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Assign sequential surrogate keys to each dimension's distinct values, scanning cases once.

    Each row has the `dimension`, either a `day` or a string `value` with its `qualifier` (a city's
    country), and a `value_key` assigned in ascending order within the dimension. Rows from
    `existing_tables` are included with their original keys, and new values are numbered after them.
    """
    entries_df = (
        cases_df.select(
            F.inline(
                F.array(
                    *[_build_entry_struct(key) for key in _get_foreign_keys(dimensions)]
                )
            )
        )
        .where(F.isnotnull("day") | F.isnotnull("value"))
        .distinct()
    )
    if not existing_tables:
        return add_list_positions(
            entries_df, list(_ENTRY_TYPES), "value_key", within=["dimension"]
        )
    existing_dfs = [
        existing_tables[dim.name].select(
            F.lit(dim.name).alias("dimension"),
            *[
                F.col(name).alias(entry_col)
                for entry_col, name in zip(_get_entry_columns(dim), dim.natural_key)
            ],
            F.col(dim.key).alias("earlier_key"),
        )
        for dim in dimensions
    ]
    merged = union_all([entries_df, *existing_dfs]).groupBy(*entries_df.columns)
    merged = merged.agg(F.min("earlier_key").alias("earlier_key"))
    sort_order = [F.asc_nulls_last("earlier_key"), *_ENTRY_TYPES]
    return add_list_positions(
        merged, sort_order, "value_key", within=["dimension"]
    ).drop("earlier_key")


def get_key_mapping(entries_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's natural and surrogate keys from `assign_surrogate_keys` output."""
    column_pairs = zip(_get_entry_columns(dimension), dimension.natural_key)
    return entries_df.where(F.col("dimension") == dimension.name).select(
        *[F.col(entry_col).alias(name) for entry_col, name in column_pairs],
        F.col("value_key").alias(dimension.key),
    )


def build_numbered_dimension(entries_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one dimension table from `assign_surrogate_keys` output."""
    dimension_df = get_key_mapping(entries_df, dimension)
    if dimension is not layout.DATE:
        return dimension_df
    return dimension_df.withColumns(
        {
            "month": F.month("full_date"),
            "month_name": month_name("full_date"),
            "quarter": F.quarter("full_date"),
            "year": F.year("full_date"),
            "day_name": day_name("full_date"),
        }
    )


def _get_foreign_keys(dimensions: Sequence[Dimension]) -> list[ForeignKey]:
    return [key for key in layout.FOREIGN_KEYS if key.dimension in dimensions]


def _get_entry_columns(dimension: Dimension) -> tuple[str, ...]:
    return ("day",) if dimension is layout.DATE else ("value", "qualifier")


def _build_entry_struct(foreign_key: ForeignKey) -> Column:
    fields = {
        name: F.lit(None).cast(data_type) for name, data_type in _ENTRY_TYPES.items()
    }
    fields.update(
        zip(
            _get_entry_columns(foreign_key.dimension),
            map(F.col, foreign_key.attributes),
        )
    )
    return F.struct(
        F.lit(foreign_key.dimension.name).alias("dimension"),
        *[value.alias(name) for name, value in fields.items()],
    )


def build_hashed_key(source_df: DataFrame, dimension: Dimension) -> HashedSurrogateKey:
    """Build a dimension's hashed surrogate key, valid for the natural keys in `source_df`.

    The surrogate key is null for rows whose natural key is missing or incomplete.
    """
    if dimension is layout.GEOLOCATION:
        conditions = [
            F.isnotnull(name) & ~F.isnan(name) for name in dimension.natural_key
        ]
    else:
        conditions = [F.isnotnull(name) for name in dimension.natural_key]
    has_natural_key = reduce(operator.and_, conditions)
    return HashedSurrogateKey.of(
        source_df, dimension.natural_key, dimension.key, has_natural_key
    )


def add_surrogate_key(
    members_df: DataFrame, dimension: Dimension, key: HashedSurrogateKey | None = None
) -> DataFrame:
    """Add the hashed surrogate key after the natural key columns and drop rows where it is null.

    If `key` is not provided, the members are materialized and checked for hash collisions.
    """
    if key is None:
        members_df = materialize(members_df)
        key = build_hashed_key(members_df, dimension)
    attribute_cols = [
        name for name in members_df.columns if name not in dimension.natural_key
    ]
    keyed_df = key.add_to(members_df).select(
        *dimension.natural_key, dimension.key, *attribute_cols
    )
    return keyed_df.where(F.isnotnull(dimension.key))


def get_dimension_members(records: Records, dimension: Dimension) -> DataFrame:
    """Return the rows of a high-cardinality dimension, without surrogate keys."""
    return {
        layout.GEOLOCATION: _get_distinct_coordinates,
        layout.OFFICER: lambda records: people.resolve_officers(records.police),
        layout.JUDGE: lambda records: people.resolve_judges(records.court),
        layout.VICTIM: people.resolve_victims,
        layout.DEFENDANT: people.resolve_defendants,
    }[dimension](records)


def build_hashed_dimension(records: Records, dimension: Dimension) -> DataFrame:
    """Build a high-cardinality dimension table with hashed surrogate keys."""
    return add_surrogate_key(get_dimension_members(records, dimension), dimension)


def _get_distinct_coordinates(records: Records) -> DataFrame:
    return (
        people.get_prosecuted_crimes(records, "latitude", "longitude")
        .drop("crime_id")
        .distinct()
    )
