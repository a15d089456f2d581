"""CLI commands for publishing, ingesting and monitoring feeds."""

from __future__ import annotations

import time
from argparse import Namespace

from pyspark.sql import SparkSession

from casework.cli.options import (
    FAILURE,
    SUCCESS,
    add_command,
    add_stream_options,
    write_or_show,
)
from casework.sources.table_set import TARGET_FILE_BYTES
from casework.sources.tables import read_parquet
from casework.streaming import quality, upkeep
from casework.streaming.feeds import COURT, FEEDS, FEEDS_BY_NAME
from casework.streaming.ingest import FeedIngest
from casework.streaming.lake import Lake
from casework.streaming.late_parents import LateParentBuffer
from casework.streaming.live_counts import LiveCounts
from casework.streaming.publish import Publisher
from casework.streaming.side_by_side import ingest_concurrently
from casework.streaming.upsert import merge_court_lines

FEED_REPORTS = {
    "rule-flags": quality.rule_flags,
    "rule-summary": quality.rule_summary,
    "national-ids": quality.national_ids,
    "unlisted-values": quality.unlisted_values,
    "delivery-lag": lambda lines_df, _: quality.compute_delivery_lag(lines_df),
}


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers, "publish", publish, ["landing", "feeds", "checkpoint"]
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--batch", metavar="ID", help="only this batch, not all that are waiting"
    )
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help='keep watching, every "5 seconds", say'
    )
    parser.add_argument(
        "--numbered",
        action="store_true",
        help='lines are {"line_id": 7, "payload": "..."}',
    )

    parser = add_command(
        subparsers, "ingest", ingest, ["source", "lake", "checkpoint"], ["stored"]
    )
    parser.add_argument("feed", choices=FEEDS_BY_NAME)
    add_stream_options(parser)

    required_paths = ["feeds", "lake", "checkpoint"]
    add_stream_options(
        add_command(subparsers, "ingest-all", ingest_all, required_paths, ["stored"])
    )
    add_command(subparsers, "readmit", readmit, ["lake"], ["stored"])
    required_paths = ["feeds", "state", "checkpoint"]
    parser = add_command(
        subparsers, "hold-cases", hold_cases, required_paths, ["stored"]
    )
    parser.add_argument(
        "--with-stays", action="store_true", help="hold prison lines as well"
    )
    add_stream_options(parser)
    required_paths = ["source", "state", "checkpoint"]
    add_stream_options(
        add_command(subparsers, "live-counts", live_counts, required_paths, ["output"])
    )
    add_command(subparsers, "merge-cases", merge_cases, ["source", "state"], ["stored"])

    parser = add_command(subparsers, "check-feed", check_feed, ["source"], ["output"])
    parser.add_argument("feed", choices=FEEDS_BY_NAME)
    parser.add_argument("report", choices=FEED_REPORTS)
    add_command(subparsers, "batch-audit", batch_audit, ["lake"], ["output"])
    parser = add_command(subparsers, "compact", compact, ["lake"], ["output"])
    parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="default: %(default)s",
    )
    parser = add_command(subparsers, "health", health, ["lake"], ["stored"])
    parser.add_argument(
        "--wait", type=float, default=30, metavar="SECONDS", help="default: 30"
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish landed JSON Lines batches, sending each record once, keyed by its ID."""
    publisher = Publisher(spark, options.feeds, options.numbered)
    query = publisher.start(
        options.landing, options.checkpoint, options.batch, options.every
    )
    query.awaitTermination()


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream one feed into the lake, applying validation rules and referential integrity checks."""
    feed = FEEDS_BY_NAME[options.feed]
    lake = Lake(spark, options.lake, options.stored)
    job = FeedIngest(feed, lake)
    query = job.start(
        options.source, options.checkpoint, options.every, options.batch_limit
    )
    query.awaitTermination()


def ingest_all(spark: SparkSession, options: Namespace) -> int:
    """Ingest all three feeds concurrently, and fail if any feed ends up with an empty layer."""
    lake = Lake(spark, options.lake, options.stored)
    empty_tables = ingest_concurrently(
        options.feeds, lake, options.checkpoint, options.every, options.batch_limit
    )
    return FAILURE if empty_tables else SUCCESS


def readmit(spark: SparkSession, options: Namespace) -> None:
    """Reprocess all quarantined orphan records, e.g. after a backfill of the stored records."""
    lake = Lake(spark, options.lake, options.stored)
    for feed in FEEDS:
        FeedIngest(feed, lake).settle(all_orphans=True)


def hold_cases(spark: SparkSession, options: Namespace) -> None:
    """Buffer lines until their parent record arrives, then emit them to the STATE/admitted* feeds."""
    feeds = FEEDS if options.with_stays else FEEDS[:-1]
    buffer = LateParentBuffer(spark, options.state, options.stored, feeds)
    query = buffer.start(
        options.feeds, options.checkpoint, options.every, options.batch_limit
    )
    query.awaitTermination()


def live_counts(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update daily crime counts by city and type from the police feed."""
    job = LiveCounts(spark, options.state)
    query = job.start(
        options.source, options.checkpoint, options.every, options.batch_limit
    )
    query.awaitTermination()
    write_or_show(job.counts(), options.output)


def merge_cases(spark: SparkSession, options: Namespace) -> None:
    """Upsert court feed lines into a table holding the latest version of each case."""
    merged_df = merge_court_lines(
        read_parquet(spark, options.source),
        options.state,
        COURT.records.read_or_empty(spark, options.stored),
    )
    write_or_show(merged_df.groupBy("action").count())


def check_feed(spark: SparkSession, options: Namespace) -> None:
    """Run a data quality report on a feed without ingesting it."""
    lines_df = read_parquet(spark, options.source)
    write_or_show(
        FEED_REPORTS[options.report](lines_df, FEEDS_BY_NAME[options.feed]),
        options.output,
    )


def batch_audit(spark: SparkSession, options: Namespace) -> None:
    """Report the processing outcomes of the lines in each ingested batch."""
    write_or_show(
        Lake(spark, options.lake).batch_audit().orderBy("feed", "batch_id"),
        options.output,
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the lake's small files, and report file stats by layer and date before and after."""
    write_or_show(
        upkeep.compact_lake(Lake(spark, options.lake), options.target_mb << 20),
        options.output,
    )


def health(spark: SparkSession, options: Namespace) -> int:
    """Monitor the gold layer, and fail if no feed adds a row during the wait period."""
    lake = Lake(spark, options.lake, options.stored)
    growth = upkeep.measure_gold_growth(lake, lambda: time.sleep(options.wait))
    write_or_show(upkeep.build_growth_report(spark, growth))
    return SUCCESS if upkeep.is_healthy(growth) else FAILURE
