"""Queries that run the feed jobs to completion over a directory of feed and record tables.

Output is written to scratch directories that live for the duration of the Spark application.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import union_all, repartition_small_scan
from casework.sources.storage import create_scratch_folder
from casework.sources.streams import (
    LINE_SCHEMA,
    get_feed_location,
    read_lines,
    start_stream,
)
from casework.streaming import quality, upkeep
from casework.streaming.feeds import CORRECTIONS, COURT, FEEDS, POLICE, FeedSpec
from casework.streaming.late_parents import LateParentBuffer
from casework.streaming.live_counts import LiveCounts
from casework.streaming.upsert import merge_court_lines


def read_feed_table(
    spark: SparkSession, data_dir: str, feed: FeedSpec, schema: str = LINE_SCHEMA
) -> DataFrame:
    """Read all lines of a feed as a batch DataFrame."""
    return spark.read.schema(schema).parquet(
        get_feed_location(spark, data_dir, feed.name)
    )


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, FeedSpec], DataFrame],
    feeds: Sequence[FeedSpec] = FEEDS,
    schema: str = LINE_SCHEMA,
) -> DataFrame:
    return union_all(
        build_report(
            repartition_small_scan(read_feed_table(spark, data_dir, feed, schema)), feed
        ).select(F.lit(feed.name).alias("feed"), "*")
        for feed in feeds
    )


def police_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the six blocking rules each police line violates."""
    return _union_feed_reports(spark, data_dir, quality.rule_flags, [POLICE]).drop(
        "feed"
    )


def court_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the eight blocking rules each court line violates."""
    return _union_feed_reports(spark, data_dir, quality.rule_flags, [COURT]).drop(
        "feed"
    )


def corrections_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the six blocking rules each corrections line violates."""
    return _union_feed_reports(spark, data_dir, quality.rule_flags, [CORRECTIONS]).drop(
        "feed"
    )


def feed_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each of the twenty blocking rules is violated."""
    return _union_feed_reports(spark, data_dir, quality.rule_summary)


def national_id_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the national IDs in all three feeds to a canonical nine-digit format."""
    return _union_feed_reports(spark, data_dir, quality.national_ids)


def feed_unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verdicts, crime types and release reasons that are not among the allowed values."""
    return _union_feed_reports(
        spark, data_dir, quality.unlisted_values, [COURT, CORRECTIONS]
    )


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery lag and the number of late lines for each delivered batch."""
    schema = f"{LINE_SCHEMA}, arrived_at timestamp"
    return _union_feed_reports(
        spark,
        data_dir,
        lambda lines_df, _: quality.compute_delivery_lag(lines_df),
        schema=schema,
    )


def court_late_parent_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid court line's parent crime arrived on time, late or never."""
    buffer = LateParentBuffer(
        spark, create_scratch_folder(spark, "waiting-room"), stored=data_dir
    )
    buffer.start(data_dir, f"{buffer.root}/checkpoint").awaitTermination()
    return buffer.outcomes()


def corrections_late_parent_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid corrections line's parent case arrived on time, late or never.

    Also checks that the line and its case refer to the same person.
    """
    buffer = LateParentBuffer(
        spark, create_scratch_folder(spark, "waiting-room"), data_dir, FEEDS
    )
    buffer.start(data_dir, f"{buffer.root}/checkpoint").awaitTermination()
    return buffer.outcomes(CORRECTIONS)


def live_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire police stream and return daily crime counts by city and crime type."""
    live_counts = LiveCounts(spark, create_scratch_folder(spark, "live-counts"))
    source = get_feed_location(spark, data_dir, POLICE.name)
    live_counts.start(source, f"{live_counts.root}/checkpoint").awaitTermination()
    return live_counts.counts()


def court_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the court feed into the stored records and return the latest version of each case."""
    merged_df = merge_court_lines(
        read_feed_table(spark, data_dir, COURT),
        create_scratch_folder(spark, "court-cases"),
        COURT.records.read(spark, data_dir),
    )
    return merged_df.select(
        "case_id",
        "linked_crime_id",
        "case_status",
        "verdict",
        "verdict_date",
        "defendant_national_id",
        "ingested_at",
        "action",
    )
