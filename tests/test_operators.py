"""Tests for generic operators against plain joins and brute force on synthetic data."""

import random
import re
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.operators import frames, skew
from casework.operators.density import assign_density_clusters
from casework.operators.keys import HashedSurrogateKey
from casework.operators.numbering import (
    add_list_positions,
    add_row_numbers,
    repeat_rows,
)
from casework.operators.resolve import deduplicate_and_select, first_non_null
from casework.operators.summaries import (
    most_frequent,
    densify_matrix,
    combine_single_rows,
)
from casework.sources.tables import create_small_df
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows


def make_keyed_df(spark, value_column, **key_counts):
    keys = [
        None if key == "null" else key
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    rows = [(key, i % 7) for i, key in enumerate(keys)]
    return create_small_df(spark, rows, f"key string, {value_column} int")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted_sides", ["left", "right", "left right"])
def test_salted_join_matches_plain_join(spark, how, salted_sides):
    left_df = make_keyed_df(
        spark, "a", both=30, only_left=20, few=2, hot_right=1, lonely=1, null=15
    )
    right_df = make_keyed_df(
        spark, "b", both=25, only_right=20, few=3, hot_right=3, null=15
    )
    hot_keys = dict.fromkeys(
        ["both", "only_left", "only_right", "hot_right", "nowhere", None], 9
    )
    left_hot_keys, right_hot_keys = (
        hot_keys if side in salted_sides else {} for side in ("left", "right")
    )
    joined_df = skew.salted_join(
        left_df, right_df, "key", how, left_hot_keys, right_hot_keys
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_rows_are_numbered_within_groups_spanning_range_partitions(spark):
    df = make_keyed_df(spark, "value", large=700, small=3, single=1).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = add_row_numbers(
            df, ["value"], "position", ["key"], size_into="size"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        (key, value, position, size)
        for key, size, offset in (
            ("large", 700, 0),
            ("small", 3, 700),
            ("single", 1, 703),
        )
        for position, value in enumerate(
            sorted(i % 7 for i in range(offset, offset + size)), 1
        )
    ]
    assert collect_sorted_rows(
        numbered_df, "key", "value", "position", "size"
    ) == sorted(expected)


@pytest.mark.parametrize("limit", [0, frames.SMALL_TABLE_BYTES], ids=["long", "short"])
def test_list_positions_are_independent_of_small_table_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", limit)
    names_df = create_small_df(spark, [("b",), ("É",), ("B",), (None,)], "name string")
    numbered_df = add_list_positions(names_df, ["name"], "position")
    assert collect_sorted_rows(numbered_df, "position", "name") == [
        (1, None),
        (2, "B"),
        (3, "b"),
        (4, "É"),
    ]


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    values_df = spark.range(1_000).select((F.col("id") % 500).alias("value"))
    keys_df = (
        HashedSurrogateKey.of(values_df, ["value"], "key", bits=8)
        .add_to(values_df)
        .distinct()
    )
    assert keys_df.count() == keys_df.select("key").distinct().count() == 500
    assert keys_df.where("key < 0").count() > 0

    extended_values_df = spark.range(700).toDF("value")
    extended_keys_df = HashedSurrogateKey.of(
        frames.union_all([keys_df, extended_values_df]), ["value"], "key", bits=8
    ).add_to(extended_values_df)
    assert extended_keys_df.select("key").distinct().count() == 700
    assert_same_rows(extended_keys_df.where("value < 500"), keys_df)


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    df = create_small_df(
        spark, [("light", 2), ("heavy", 5_003)], "name string, times long"
    )
    repeated_df = repeat_rows(df, "times", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    expected = [("heavy", i + 1) for i in range(5_003)] + [("light", 1), ("light", 2)]
    assert collect_sorted_rows(repeated_df, "name", "copy") == expected
    assert len(set(collect_sorted_rows(repeated_df, "task"))) > 4


def test_deduplicate_and_select_matches_distinct(spark):
    rows = [("a", 0.0, None, "x"), ("a", -0.0, None, "x"), ("a", 0.0, "x", None)]
    rows += [
        ("a", nan, "", ""),
        ("a", nan, "", ""),
        ("a", None, "", ""),
        (None, 1.0, "", ""),
    ]
    df = create_small_df(
        spark, rows, "kept string, number double, first string, second string"
    )
    assert collect_sorted_rows(
        deduplicate_and_select(df, "kept")
    ) == collect_sorted_rows(df.distinct(), "kept")


def test_first_non_null_values_may_come_from_different_rows(spark):
    rows = [(3, "late", "only"), (1, None, None), (2, "early", None)]
    df = create_small_df(spark, rows, "at int, name string, badge string")
    resolved_df = df.agg(
        first_non_null("name", ["at"]), first_non_null("badge", ["at"])
    )
    assert collect_sorted_rows(resolved_df) == [("early", "only")]


def test_most_frequent_breaks_ties_by_name_with_nulls_last(spark):
    counts_df = create_small_df(
        spark, [(None, 5), ("b", 5), ("a", 5), ("A", 4)], "name string, n long"
    )
    assert collect_sorted_rows(counts_df.agg(most_frequent("name", "n"))) == [("a",)]


def test_densify_matrix_fills_missing_cells_with_zero(spark):
    sparse_df = create_small_df(
        spark, [("a", "x", 2), ("b", "y", 3)], "r string, c string, n long"
    )
    expected = [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 3)]
    assert collect_sorted_rows(densify_matrix(sparse_df, "r", "c", "n")) == expected


def test_densify_matrix_avoids_collect_aggregates_for_wide_matrix(spark, capsys):
    sparse_df = spark.range(5_000).select(
        (F.col("id") % 2).alias("r"), "id", F.lit(1).alias("n")
    )
    dense_df = densify_matrix(sparse_df, "r", "id", "n")
    assert collect_sorted_rows(dense_df) == [
        (r, c, int(c % 2 == r)) for r in range(2) for c in range(5_000)
    ]
    dense_df.explain()
    assert "collect_" not in capsys.readouterr().out


def test_combine_single_rows_returns_nulls_for_empty_input(spark):
    combined_df = combine_single_rows(
        create_small_df(spark, [(1,)], "a int"), create_small_df(spark, [], "b int")
    )
    assert collect_sorted_rows(combined_df) == [(1, None)]


def scattered(rng):
    return {(rng.randrange(160), rng.randrange(160)) for _ in range(500)}


def crowds_just_in_and_out_of_reach(rng):
    dense_block = {(x, y) for x in range(14) for y in range(14)}
    return {(x_offset + x, y) for x_offset in (0, 20, 41) for x, y in dense_block}


def streets_across_many_tiles(rng):
    diagonal = {(5 * step, 4 * step) for step in range(600)}
    return (
        diagonal | {(2_995 - 7 * step, 2_396) for step in range(400)} | {(9_000, 9_000)}
    )


@pytest.mark.parametrize(
    ("layout", "min_points"),
    [
        (scattered, 6),
        (crowds_just_in_and_out_of_reach, 5),
        (streets_across_many_tiles, 3),
    ],
)
def test_density_clusters_match_brute_force(spark, layout, min_points):
    rng = random.Random(2)
    coordinates = sorted(layout(rng))
    ids = rng.sample(range(len(coordinates)), len(coordinates))
    locations = [
        (location_id, x, y, rng.choice([1, 1, 1, 3]))
        for location_id, (x, y) in zip(ids, coordinates)
    ]
    df = create_small_df(spark, locations, "id long, x long, y long, points long")
    actual = collect_sorted_rows(
        assign_density_clusters(df, 7, min_points), "id", "role", "cluster"
    )
    assert actual == brute_force.compute_density_clusters(locations, 7, min_points)


def test_schema_errors_name_duplicate_and_missing_columns(spark):
    df = spark.range(1).select("id", F.col("id").alias("ID"))
    with pytest.raises(frames.SchemaError, match="duplicate columns: id"):
        frames.require_columns(df, [], "the table")
    with pytest.raises(frames.SchemaError, match="lacks required columns: name"):
        frames.require_columns(spark.range(1), ["id", "name"], "the table")
