"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits skewed partitions, but not on the nullable side of an outer
join or when the other input is an aggregate, which covers most joins here. Hot keys are therefore
detected up front, and only those keys are salted. Without hot keys, a regular join is used.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import is_small, get_shuffle_partitions, union_all
from casework.sources.tables import create_small_df

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[Hashable, int]

NO_HOT_KEYS: HotKeys = MappingProxyType({})

MIN_HOT_ROWS = 10_000
SAMPLE_FRACTION = 0.005
SALT_BUCKETS_PER_TASK = 8

# Target number of output rows per salt bucket for keys in a many-to-many join.
ROWS_PER_SALT_BUCKET = 250_000

_EVERY_ROW = "_every_row"


def get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket count for a key that holds all rows; other keys scale by row share."""
    return SALT_BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Find each column's values that occur in roughly `MIN_HOT_ROWS` rows or more.

    The columns must share a data type. The result is bounded because at most
    `get_max_salt_buckets` values per column can exceed one bucket. Counts are estimated from one
    sampled scan, and small tables are skipped entirely. This is safe because the result affects
    only how rows are distributed across tasks, never which rows a join returns.
    """
    hot_keys: dict[str, dict] = {name: {} for name in columns}
    if is_small(df):
        return hot_keys
    max_buckets = get_max_salt_buckets(df.sparkSession)
    top_keys = (
        df.select(*columns, F.lit(None).alias(_EVERY_ROW))
        .sample(SAMPLE_FRACTION, seed=0)
        .unpivot([], [*columns, _EVERY_ROW], "column", "key")
        .groupBy("column", "key")
        .count()
        .where(F.col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(max_buckets * len(columns) + 1)
    )
    for column, key, count in top_keys:
        if column != _EVERY_ROW:
            row_fraction = count / top_keys[0]["count"]
            hot_keys[column][key] = math.ceil(row_fraction * max_buckets)
    return hot_keys


def find_fan_out_keys(*joins: tuple[DataFrame, DataFrame]) -> list[HotKeys]:
    """Find the high-fan-out keys of each join, given as two single-column DataFrames of one type.

    Such a key may be only a small fraction of either table. Its salt bucket count applies to both
    sides, so its output is split into that count squared. One sampled scan covers all the joins.
    """
    samples = union_all(
        keys.toDF("key").sample(SAMPLE_FRACTION, seed=side).withColumns(labels)
        for join_index, join in enumerate(joins)
        for side, keys in enumerate(join)
        for labels in [{"join": F.lit(join_index), "is_left": F.lit(side == 0)}]
    )
    estimated_rows = (
        F.count_if("is_left") * F.count_if(~F.col("is_left")) / SAMPLE_FRACTION**2
    )
    max_buckets = get_max_salt_buckets(samples.sparkSession)
    top_keys = (
        samples.dropna()
        .groupBy("join", "key")
        .agg((estimated_rows / ROWS_PER_SALT_BUCKET).alias("parts"))
        .where(F.col("parts") > 1)
        .orderBy(F.desc("parts"))
        .take(max_buckets)
    )
    fan_out_keys: list[dict] = [{} for _ in joins]
    for join_index, key, output_buckets in top_keys:
        fan_out_keys[join_index][key] = math.ceil(
            math.sqrt(min(output_buckets, max_buckets))
        )
    return fan_out_keys


def merge_hot_keys(hot: HotKeys, other: HotKeys) -> HotKeys:
    """Merge two hot key mappings, keeping the larger salt bucket count for each key."""
    return {key: max(hot.get(key, 1), other.get(key, 1)) for key in {**hot, **other}}


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_left: HotKeys = NO_HOT_KEYS,
    hot_right: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the equivalent of `left.join(right, key, how)`, salting hot keys to reduce skew.

    A hot key's rows are split into salt buckets, and the matching rows on the other side are
    replicated once per bucket. `how` must be "inner" or "left".
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    if hot_right and how == "left":
        # An unmatched left row must still produce one output row, not one per salt bucket.
        present_keys = (
            filter_to_hot_keys(right, key, hot_right).select(key).distinct().collect()
        )
        hot_right = {row[key]: hot_right[row[key]] for row in present_keys}
    salt_cols = []
    if hot_left:
        left, right = _add_salt(left, right, key, hot_left, "_left_piece")
        salt_cols.append("_left_piece")
    if not hot_right:
        return left.join(right, [key, *salt_cols], how).drop("_pieces", *salt_cols)

    right, left = _add_salt(right.drop("_pieces"), left, key, hot_right, "_right_piece")
    salt_cols.append("_right_piece")
    if hot_left.keys() & hot_right.keys():
        # The output may be huge even when the inputs are small enough to fit in one partition.
        left = left.repartition(get_shuffle_partitions(left), key, *salt_cols)
        right = right.repartition(get_shuffle_partitions(left), key, *salt_cols)
    return (
        left.join(right.withColumn("_matched", F.lit(True)), [key, *salt_cols], how)
        .where(F.isnotnull("_matched") | (F.col("_pieces") == 1))
        .drop("_matched", "_pieces", *salt_cols)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if small and salting otherwise."""
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, find_hot_keys(df.select(key), key)[key])


def salted_semi_join(
    left: DataFrame,
    key: str,
    right: DataFrame,
    right_key: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return `left` rows whose `key` matches a `right_key`; `hot` holds the hot keys of `left`."""
    distinct_keys = right.select(F.col(right_key).alias(key)).distinct()
    return salted_join(left, distinct_keys, key, hot_left=hot)


def filter_to_hot_keys(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Return the rows whose `key` is a non-null hot key."""
    return df.join(_build_salt_counts(df, key, hot), key, "left_semi")


def _build_salt_counts(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Build a broadcast table of bucket counts per hot key; `find_hot_keys` bounds its size."""
    schema = f"{key} {dict(df.dtypes)[key]}, _pieces int"
    return F.broadcast(create_small_df(df.sparkSession, hot.items(), schema))


def _add_salt(
    skewed_df: DataFrame, other_df: DataFrame, key: str, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each skewed row a salt and replicate `other_df` rows across all their key's buckets.

    The salt is a hash of the row's values and input partition id. This spreads even duplicate
    rows across buckets while remaining deterministic on task retries.
    """
    counts = _build_salt_counts(skewed_df, key, hot)
    num_buckets = F.when(F.isnull(key), hot.get(None, 1)).otherwise(F.col("_pieces"))
    row_hash = F.xxhash64(F.spark_partition_id(), *skewed_df.columns)
    row_salt = (
        F.when(num_buckets > 1, F.pmod(row_hash, num_buckets)).otherwise(0).cast("int")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    return (
        skewed_df.join(counts, key, "left")
        .withColumn(salt_col, row_salt)
        .drop("_pieces"),
        other_df.join(counts, key, "left")
        .fillna(1, ["_pieces"])
        .withColumn(salt_col, all_salts),
    )
