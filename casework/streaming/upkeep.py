"""Lake maintenance: small-file compaction and table growth health checks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import union_all
from casework.session import concurrently
from casework.sources.table_set import TARGET_FILE_BYTES, TableSet
from casework.sources.tables import create_empty_df, create_small_df
from casework.streaming.feeds import FEEDS, FeedSpec
from casework.streaming.lake import DATED_LAYERS, GOLD, Lake

log = logging.getLogger(__name__)

_FILE_STATS_SCHEMA = "feed string, layer string, is_after boolean, partition_date date, bytes long, rows long"


def compact_lake(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact all tables and return row and file statistics per feed, layer and date partition.

    If a stream commits concurrently, its commit takes precedence and this job fails without
    modifying that feed.
    """

    def compact_feed(feed: FeedSpec) -> list[DataFrame]:
        tables = lake.tables(feed)
        return _get_file_stats(tables, feed, False) + _get_file_stats(
            tables.compact(target_bytes), feed, True
        )

    stats_dfs = [
        df
        for feed_dfs in concurrently(lake.spark, compact_feed, FEEDS)
        for df in feed_dfs
    ]
    is_after = F.col("is_after")
    return (
        union_all([create_empty_df(lake.spark, _FILE_STATS_SCHEMA), *stats_dfs])
        .where(F.col("rows") > 0)
        .groupBy("feed", "layer", "partition_date")
        .agg(
            F.sum(F.when(is_after, F.col("rows"))).alias("row_count"),
            F.count_if(~is_after).alias("files_before"),
            F.count_if(is_after).alias("files_after"),
            F.sum(F.when(~is_after, F.col("bytes"))).alias("bytes_before"),
        )
    )


def _get_file_stats(
    tables: TableSet, feed: FeedSpec, is_after: bool
) -> list[DataFrame]:
    labels = {"feed": F.lit(feed.name), "is_after": F.lit(is_after)}
    return [
        files_df.withColumns({**labels, "layer": F.lit(layer.name)})
        for layer in DATED_LAYERS
        if (files_df := tables.files(layer.name)) is not None
    ]


class TableGrowth(NamedTuple):
    """A feed's gold row counts at two points in time; None if the table was missing or unreadable."""

    feed: str
    rows_before: int | None
    rows_after: int | None

    @property
    def growth(self) -> int | None:
        return None if None in self else self.rows_after - self.rows_before


def measure_gold_growth(lake: Lake, wait_fn: Callable[[], object]) -> list[TableGrowth]:
    """Count each feed's gold rows, including stored records, before and after calling `wait_fn`."""

    def count_gold_rows(feed: FeedSpec) -> int | None:
        try:
            streamed_df = lake.tables(feed).read(GOLD.name)
            gold_df = feed.records.read_optional(lake.spark, lake.stored, streamed_df)
            return None if gold_df is None else gold_df.count()
        except Exception:
            log.exception("could not read the gold table of %s", feed.name)
            return None

    counts_before = concurrently(lake.spark, count_gold_rows, FEEDS)
    wait_fn()
    counts_after = concurrently(lake.spark, count_gold_rows, FEEDS)
    return [
        TableGrowth(feed.name, *counts)
        for feed, *counts in zip(FEEDS, counts_before, counts_after)
    ]


def is_healthy(growth_stats: Sequence[TableGrowth]) -> bool:
    """Return whether any feed's gold table grew."""
    return any((stat.growth or 0) > 0 for stat in growth_stats)


def build_growth_report(
    spark: SparkSession, growth_stats: Sequence[TableGrowth]
) -> DataFrame:
    """Build a DataFrame of growth per feed, with the overall `healthy` status on every row."""
    schema = (
        "feed string, rows_before long, rows_after long, growth long, healthy boolean"
    )
    return create_small_df(
        spark,
        [(*stat, stat.growth, is_healthy(growth_stats)) for stat in growth_stats],
        schema,
    )
