"""Kafka source and sink for feed lines. Requires Spark's Kafka connector package."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = "kafka://"

# Append to a topic URI to keep reading when retention has deleted unread records.
SKIP_LOST_SUFFIX = "?skip-lost-records"

_HEADERS = ("line_id", "batch_id")
_MAX_PARTITIONS = 1 << 16
_OFFSET_ID_BASE = 1 << 62


@dataclass(frozen=True)
class Topic:
    """A Kafka topic with the URI `kafka://host:port[,host:port]/name[?skip-lost-records]`."""

    servers: str
    name: str
    skips_lost_records: bool = False

    @classmethod
    def parse(cls, uri: str) -> Topic | None:
        """Parse a Kafka topic URI, or return None for a filesystem path."""
        if not uri.startswith(SCHEME):
            return None
        servers, _, name = (
            uri.removeprefix(SCHEME).removesuffix(SKIP_LOST_SUFFIX).partition("/")
        )
        if not servers or not name or "?" in name:
            raise ValueError(
                f"expected {SCHEME}host:port/topic[{SKIP_LOST_SUFFIX}], got {uri}"
            )
        return cls(servers, name, uri.endswith(SKIP_LOST_SUFFIX))

    def child(self, suffix: str) -> str:
        """Return the URI of the topic `NAME.suffix`, with the same servers and options."""
        return f"{SCHEME}{self.servers}/{self.name}.{suffix}{SKIP_LOST_SUFFIX * self.skips_lost_records}"

    def read_options(self, max_records: int | None = None) -> dict[str, str]:
        """Return options to read from the earliest offset and, by default, fail on data loss."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(not self.skips_lost_records).lower(),
            "includeHeaders": "true",
        }
        return options | (
            {"maxOffsetsPerTrigger": str(max_records)} if max_records else {}
        )

    def read(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        """Read the topic as a streaming DataFrame of feed lines."""
        reader = spark.readStream.format("kafka").options(
            **self.read_options(max_records)
        )
        return records_to_lines(reader.load())

    def write(self, messages_df: DataFrame) -> None:
        """Publish keyed messages. Delivery is at-least-once; ingestion deduplicates them."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages_to_records(messages_df).write.format("kafka").options(**options).save()


def records_to_lines(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed lines, taking IDs from headers so they are stable on resend.

    For records from other producers that lack these headers, `line_id` is derived from the offset
    and partition, and `batch_id` from the timestamp's epoch hour.
    """

    def parse_long_header(name: str) -> Column:
        headers = F.filter("headers", lambda header: header["key"] == name)
        return F.get(headers, 0)["value"].cast("string").try_cast("long")

    fallback_line_id = (
        F.col("offset") * _MAX_PARTITIONS + F.col("partition") + _OFFSET_ID_BASE
    )
    epoch_hour = F.floor(F.unix_seconds("timestamp") / 3600)
    return records_df.select(
        F.coalesce(parse_long_header("line_id"), fallback_line_id).alias("line_id"),
        F.coalesce(parse_long_header("batch_id"), epoch_hour).alias("batch_id"),
        F.col("value").cast("string").alias("payload"),
    )


def messages_to_records(messages_df: DataFrame) -> DataFrame:
    """Convert feed lines with a `message_key` to the Kafka sink schema."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _HEADERS
    ]
    return messages_df.select(
        F.col("message_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(*headers).alias("headers"),
    )
