"""Parse and validate feed lines, and build data quality reports for the source systems.

Validation is stateless and needs no shuffle, so the input may be a table, micro-batch or stream.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.dates import parse_instant, utc_date
from casework.functions.identity import canonical_national_id
from casework.functions.json_text import parse_json_object
from casework.functions.text import is_one_of, trim_to_null
from casework.operators.frames import with_column_evaluated_once
from casework.operators.rules import (
    ISSUE_COUNT,
    apply_rules,
    passes_rules,
    summarise_rules,
)
from casework.streaming.feeds import FeedSpec

LATE_AFTER_DAYS = 7


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Add `message`: the payload as a struct, or null if it is not exactly one JSON object."""
    return with_column_evaluated_once(
        lines, "message", parse_json_object("payload", schema)
    )


def validate_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add `message`, cleaned columns and rule flags to every line, including unreadable ones."""
    cleaned_df = parse_lines(lines, feed.schema).withColumns(feed.cleaning())
    return apply_rules(cleaned_df, feed.rules())


def filter_readable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed or validated lines whose payload is a single JSON object."""
    return parsed_df.where(F.isnotnull("message"))


def get_valid_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Validate the lines and return those that pass every rule."""
    return validate_lines(lines, feed).where(passes_rules())


def rule_flags(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return rule flags per readable line. A null `event_date` falls back to `ingested_at`."""
    return filter_readable_lines(validate_lines(lines, feed)).select(
        "line_id",
        feed.key,
        F.coalesce("event_date", utc_date("ingested_at")).alias("event_date"),
        *feed.rule_names,
        ISSUE_COUNT,
    )


def rule_summary(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Count the readable lines that fail each rule."""
    return summarise_rules(
        filter_readable_lines(validate_lines(lines, feed)), feed.rule_names
    )


def national_ids(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return each readable line's national ID in raw and canonical nine-digit form."""
    raw_id = F.col(f"message.{feed.person}.national_id")
    return filter_readable_lines(
        parse_lines(lines, f"{feed.person} struct<national_id:string>")
    ).select(
        "line_id",
        raw_id.alias("raw_id"),
        canonical_national_id(raw_id).alias("national_id"),
    )


def unlisted_values(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Count each value outside the feed's allowed values, whether or not a rule rejects it."""
    schema = ", ".join(f"{name} string" for name in feed.value_lists)
    field_value_structs = []
    for name, allowed_values in feed.value_lists.items():
        value = trim_to_null(f"message.{name}")
        unlisted_value = F.when(~is_one_of(value, allowed_values), value)
        field_value_structs.append(
            F.struct(F.lit(name).alias("field"), unlisted_value.alias("value"))
        )
    return (
        parse_lines(lines, schema)
        .select(F.inline(F.array(*field_value_structs)))
        .where(F.isnotnull("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("line_count"))
    )


def compute_delivery_lag(
    lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Aggregate the lag in seconds from the source timestamp to `arrived_at` per delivery batch.

    This reveals a lagging source system before its missing data shows up in the reports.
    """
    source_timestamp = parse_instant("message._ingested_at")
    lag = F.col("lag")
    return (
        parse_lines(lines, "_ingested_at string")
        .withColumn(
            "lag", F.unix_seconds("arrived_at") - F.unix_seconds(source_timestamp)
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("total_lines"),
            F.count(lag).alias("stamped_lines"),
            F.count_if(lag > timedelta(days=late_after_days).total_seconds()).alias(
                "late_lines"
            ),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
