"""Shared helpers for sanitising text, building document keys, and filtering rows by key.

A documents table has an integer `doc_id` and a `text`, both nullable, and may contain duplicate
rows. Other columns may have any names: reports omit them, and filters pass them through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.operators.frames import is_small
from casework.operators.skew import find_hot_keys, filter_to_hot_keys
from casework.sources.storage import materialize
from casework.sources.tables import create_small_df


def sanitised_text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def document_key() -> Column:
    """Return a compact, non-null key built from the document's id and text hash."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_representative_keys(members: DataFrame, group_col: str) -> DataFrame:
    """Return the `key` with the smallest id in each group, and its row count as `copies`.

    A key with a null id is selected only if every id in the group is null.
    """
    sort_key = F.struct(F.isnull("key.doc_id"), "key", "copies")
    return (
        members.groupBy(group_col, "key")
        .agg(F.count("*").alias("copies"))
        .groupBy(group_col)
        .agg(F.min(sort_key).alias("first"))
        .select(group_col, "first.key", "first.copies")
    )


def deduplicate_by_keys(
    docs: DataFrame, doc_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of `docs` for each `key` from `select_representative_keys`.

    `doc_keys` holds the materialized keys of `docs`. If the filter keys are small enough to
    broadcast, only duplicate rows are shuffled. Otherwise the texts go through one shuffle.
    """
    selected_keys = materialize(selected_keys.select("key", "copies"))
    duplicate_keys = selected_keys.where("copies > 1")
    if duplicate_keys.isEmpty():
        return _filter_by_keys(docs, doc_keys, selected_keys)
    duplicate_keys = materialize(duplicate_keys.select("key"))
    key_col = unique_column_name(docs, "key")

    def deduplicate(df: DataFrame) -> DataFrame:
        # Match the stored key type, or the join would cast the key and trigger another shuffle.
        typed_key = document_key().cast(selected_keys.schema["key"].dataType)
        return df.withColumn(key_col, typed_key).dropDuplicates([key_col])

    if is_small(duplicate_keys):
        deduplicated = deduplicate(
            _join_on_document_key(docs, F.broadcast(duplicate_keys), "left_semi")
        ).drop(key_col)
        return _filter_by_keys(docs, doc_keys, selected_keys.where("copies = 1")).union(
            deduplicated
        )
    # Duplicates are combined before the shuffle, and the join reuses the resulting partitioning.
    keys = selected_keys.select(F.col("key").alias(key_col)).hint("shuffle_hash")
    return deduplicate(docs).join(keys, key_col, "left_semi").drop(key_col)


def exclude_keys(
    docs: DataFrame, doc_keys: DataFrame, keys_to_drop: DataFrame
) -> DataFrame:
    """Drop rows whose key is in `keys_to_drop`. `doc_keys` has the materialized keys of `docs`."""
    return _skew_aware_join(
        docs, doc_keys, materialize(keys_to_drop.select("key").distinct()), "left_anti"
    )


def _filter_by_keys(
    docs: DataFrame, doc_keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Semi-join on the keys to keep or anti-join on the keys to drop, whichever set is smaller."""
    if 2 * keys_to_keep.count() <= doc_keys.count():
        return _skew_aware_join(docs, doc_keys, keys_to_keep.select("key"), "left_semi")
    return exclude_keys(
        docs,
        doc_keys,
        doc_keys.select("key").distinct().join(keys_to_keep, "key", "left_anti"),
    )


def _skew_aware_join(
    docs: DataFrame, doc_keys: DataFrame, stored_keys: DataFrame, how: str
) -> DataFrame:
    """Broadcast the keys if they are small, or use a shuffle hash join to avoid sorting the texts.

    Heavily duplicated rows would skew one task, so hot keys use a separate broadcast join.
    """
    if is_small(stored_keys):
        return _join_on_document_key(docs, F.broadcast(stored_keys), how)
    shuffled_keys = stored_keys.hint("shuffle_hash")
    hot_keys = find_hot_keys(doc_keys.select("key"), "key")["key"]
    if not hot_keys:
        return _join_on_document_key(docs, shuffled_keys, how)
    hot_keys_df = F.broadcast(
        create_small_df(docs.sparkSession, zip(hot_keys), stored_keys.schema)
    )
    hot_docs, other_docs = (
        _join_on_document_key(docs, hot_keys_df, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    stored_hot_keys = F.broadcast(filter_to_hot_keys(stored_keys, "key", hot_keys))
    return _join_on_document_key(other_docs, shuffled_keys, how).union(
        _join_on_document_key(hot_docs, stored_hot_keys, how)
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    return docs.join(keys.toDF(key_col), document_key() == F.col(key_col), how)
