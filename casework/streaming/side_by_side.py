"""Concurrent streaming ingestion of all three feeds into one lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.frames import union_all
from casework.session import concurrently
from casework.sources.streams import get_feed_location
from casework.streaming.feeds import FEEDS, FeedSpec
from casework.streaming.ingest import FeedIngest
from casework.streaming.lake import DATED_LAYERS, GOLD, Lake

log = logging.getLogger(__name__)

SETTLE_SECONDS = 30


def ingest_concurrently(
    source_root: str,
    lake: Lake,
    checkpoint_root: str,
    trigger_interval: str | None = None,
    batch_limit: int | Mapping[str, int] | None = None,
    start_order: Sequence[FeedSpec] = FEEDS,
) -> list[str]:
    """Run all three ingestion streams until they terminate and return the empty layer table names.

    The streams run independently. A line that arrives before its parent is quarantined as an orphan
    and retried in its feed's next micro-batch. Since there may not be another batch, orphans are
    also retried at the end and, if `trigger_interval` is set, every `SETTLE_SECONDS`. All streams
    stop if one fails or the job is interrupted. `batch_limit` is either a single limit applied to
    every feed or a mapping from feed name to limit.
    """
    ingests = {feed: FeedIngest(feed, lake) for feed in FEEDS}

    def retry_orphans() -> None:
        for ingest in ingests.values():
            ingest.settle()

    with ExitStack() as stack:
        queries = []
        for feed in start_order:
            source = get_feed_location(lake.spark, source_root, feed.name)
            limit = (
                batch_limit.get(feed.name)
                if isinstance(batch_limit, Mapping)
                else batch_limit
            )
            query = ingests[feed].start(
                source, f"{checkpoint_root}/{feed.name}", trigger_interval, limit
            )
            stack.callback(query.stop)
            queries.append(query)
        poll_seconds = SETTLE_SECONDS // len(queries)
        while queries := [
            query for query in queries if not query.awaitTermination(poll_seconds)
        ]:
            if trigger_interval:
                retry_orphans()
    retry_orphans()
    return _find_empty_tables(lake)


def _find_empty_tables(lake: Lake) -> list[str]:
    tables = [(layer, feed) for layer in DATED_LAYERS for feed in FEEDS]
    empty_flags = concurrently(
        lake.spark, lambda table: lake.read(*table).isEmpty(), tables
    )
    empty_tables = [
        f"{layer.name}/{feed.name}"
        for (layer, feed), is_empty in zip(tables, empty_flags)
        if is_empty
    ]
    if empty_tables:
        log.warning("no rows in %s", ", ".join(empty_tables))
    return empty_tables


def read_gold_ids(lake: Lake) -> DataFrame:
    """Return the record, line, parent and national IDs and event date of each streamed gold row."""
    return union_all(
        lake.read(GOLD, feed).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("own_id"),
            "line_id",
            feed.linked_id().alias("linked_id"),
            F.col(feed.person_id).alias("national_id"),
            "event_date",
        )
        for feed in FEEDS
    )
