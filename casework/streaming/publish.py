"""Publish landing zone files as one message per readable line, keyed by its business ID."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.operators.frames import union_all
from casework.session import concurrently
from casework.sources.kafka import Topic
from casework.sources.landing import assign_line_ids, read_landing, unwrap_lines
from casework.sources.storage import cached, exists, write_text
from casework.sources.streams import (
    MicroBatch,
    MicroBatchTable,
    get_feed_location,
    start_stream,
)
from casework.sources.tables import create_empty_df
from casework.streaming.feeds import FEEDS, FEEDS_BY_NAME
from casework.streaming.quality import parse_lines

log = logging.getLogger(__name__)

_PUBLISHED_SCHEMA = (
    "feed string, line_id long, batch_id long, message_key string, payload string"
)


def add_message_keys(lines: DataFrame) -> DataFrame:
    """Add `is_readable` and `message_key` (the raw business ID) to lines from any feed."""
    parsed_df = parse_lines(lines, ", ".join(f"{feed.key} string" for feed in FEEDS))
    business_id = F.coalesce(
        *[
            F.when(F.col("feed") == feed.name, F.col(f"message.{feed.key}"))
            for feed in FEEDS
        ]
    )
    return parsed_df.withColumns(
        {
            "message_key": F.nullif(business_id, F.lit("")),
            "is_readable": F.isnotnull("message"),
        }
    ).drop("message")


@dataclass(frozen=True)
class Publisher:
    """Publishes each feed to its own topic or table under `target` for the ingest job to read.

    Set `numbered` if the source systems wrap every payload in an envelope with its line ID.
    """

    spark: SparkSession
    target: str
    numbered: bool = False

    def start(
        self,
        landing_dir: str,
        checkpoint: str,
        batch: str | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Publish one `batch` or all pending batches, or poll at every `trigger_interval`.

        The three modes can share a checkpoint, which tracks the files already processed.
        """
        landing_df = read_landing(self.spark, landing_dir, list(FEEDS_BY_NAME), batch)
        return start_stream(
            landing_df,
            partial(self.publish, f"{checkpoint}/sent"),
            checkpoint,
            trigger_interval,
        )

    def publish(
        self, marker_dir: str, landing_df: DataFrame, micro_batch: MicroBatch
    ) -> None:
        """Publish one micro-batch, writing a marker file in `marker_dir` for each completed topic.

        A replay skips those topics. If a write was interrupted, its lines are resent with the
        same line IDs, which the ingest job uses to deduplicate them.
        """
        lines = (
            unwrap_lines(landing_df)
            if self.numbered
            else assign_line_ids(landing_df, micro_batch)
        )
        with cached(add_message_keys(lines)) as keyed_df:
            feed_counts = (
                keyed_df.groupBy("feed")
                .agg(F.count_if("is_readable"), F.count("*"))
                .collect()
            )
            feeds = [feed for feed, published, _ in feed_counts if published]
            concurrently(
                self.spark,
                lambda feed: self._send(keyed_df, feed, micro_batch, marker_dir),
                feeds,
            )
        for feed, published, total in sorted(feed_counts):
            log.info(
                "%s: published=%d unreadable=%d", feed, published, total - published
            )

    def _send(
        self, keyed_df: DataFrame, feed: str, micro_batch: MicroBatch, marker_dir: str
    ) -> None:
        messages_df = keyed_df.where(
            F.col("is_readable") & (F.col("feed") == feed)
        ).select("line_id", "batch_id", "message_key", "payload")
        if topic := Topic.parse(get_feed_location(self.spark, self.target, feed)):
            marker_path = f"{marker_dir}/{topic.name}/{micro_batch.name}"
            if not exists(self.spark, marker_path):
                topic.write(messages_df)
                write_text(self.spark, marker_path, "")
        elif not self._table(feed).has(micro_batch):
            self._table(feed).append(messages_df, micro_batch)

    def _table(self, feed: str) -> MicroBatchTable:
        return MicroBatchTable(
            self.spark, get_feed_location(self.spark, self.target, feed)
        )

    def published(self) -> DataFrame:
        """Return the published messages of all feeds when `target` is a directory."""
        dfs_by_feed = {feed: self._table(feed).read() for feed in FEEDS_BY_NAME}
        feed_dfs = [
            df.withColumn("feed", F.lit(feed))
            for feed, df in dfs_by_feed.items()
            if df is not None
        ]
        messages_df = union_all(
            [create_empty_df(self.spark, _PUBLISHED_SCHEMA), *feed_dfs]
        )
        return messages_df.withColumnRenamed("payload", "message")
