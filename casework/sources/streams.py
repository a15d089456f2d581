"""Streaming sources for feed lines, and sink tables with exactly-once appends.

Each line has a `line_id` unique within its feed, the `batch_id` of its delivery, and a `payload`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from casework.operators.frames import is_small, repartition_small_scan
from casework.session import concurrently
from casework.sources.kafka import Topic
from casework.sources.storage import HIGH_COMPRESSION_CODEC, exists, glob_paths
from casework.sources.tables import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTIONS,
    read_optional,
    resolve_table_path,
)

LINE_SCHEMA = "line_id long, batch_id long, payload string"

# A single task can write a micro-batch of this size, even if all lines share one date.
SMALL_LOAD_LINES = 200_000

# Minimum average rows per task for a date partition to be written without a shuffle.
MIN_FILE_ROWS = 250

# Maximum number of date partitions per table that are listed explicitly to skip the shuffle.
MAX_UNSHUFFLED_DATES = 500


def get_feed_location(spark: SparkSession, feeds_root: str, feed: str) -> str:
    """Return a feed's Kafka topic (e.g. `PREFIX.police`) or table path (`FOLDER/police_feed`)."""
    if prefix := Topic.parse(feeds_root):
        return prefix.child(feed)
    return resolve_table_path(spark, feeds_root, f"{feed}_feed")


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a reader for files of any age; by default Spark skips those a week behind the latest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_lines(
    spark: SparkSession, source: str, batch_limit: int | None = None
) -> DataFrame:
    """Read a Kafka topic, or a Parquet file or folder, as a stream of feed lines.

    `batch_limit` caps the number of records (topic) or files (folder) per micro-batch.
    """
    if topic := Topic.parse(source):
        return topic.read(spark, batch_limit)
    if not exists(spark, source):
        raise FileNotFoundError(f"no feed at {source}")
    # The file source only accepts a single file as a glob, so wrap the name in braces.
    parent, slash, name = source.rstrip("/").rpartition("/")
    return (
        create_file_stream_reader(spark, batch_limit)
        .schema(LINE_SCHEMA)
        .option("recursiveFileLookup", not glob_paths(spark, f"{source}/batch_id=*"))
        .parquet(f"{parent}{slash}{{{name}}}")
        .select("line_id", "batch_id", "payload")
    )


def repartition_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Apply `repartition_small_scan` unless the batch is large and already uses most cores."""
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    is_well_partitioned = (
        not is_small(batch_df) and 2 * batch_df.rdd.getNumPartitions() > cores
    )
    return batch_df if is_well_partitioned else repartition_small_scan(batch_df)


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch metadata. The ID is stable across replays but changes with a new checkpoint."""

    stream_id: str
    number: int
    line_count: int | None = None

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number:09d}"

    @property
    def folder(self) -> str:
        return f"load={self.name}"

    @property
    def mark(self) -> dict[str, int]:
        """The high-water mark recorded in a manifest to track the stream's progress."""
        return {self.stream_id: self.number}

    @property
    def is_small(self) -> bool:
        return self.line_count is not None and self.line_count <= SMALL_LOAD_LINES


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler` and saves progress in `checkpoint`.

    With a `trigger_interval` such as "10 seconds", the query runs until stopped. Otherwise it
    processes the available data and terminates.
    """

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if stream_id is None:
            raise RuntimeError(
                "the stream's id is not visible; PYSPARK_PIN_THREAD must stay on"
            )
        handler(batch_df, MicroBatch(stream_id, batch_number))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class MicroBatchTable:
    """A Parquet table partitioned by micro-batch, so a replay overwrites the previous attempt."""

    spark: SparkSession
    path: str
    date_column: str | None = None

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write a micro-batch with one file per date, or several for very large date partitions."""
        partition_cols = [self.date_column] if self.date_column else []
        if partition_cols and batch.is_small:
            # Per-file overhead dominates, and a size-based rebalance would use only one task.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        elif batch.is_small or batch.line_count is None:
            df = df.hint("rebalance", *partition_cols)
        else:
            df = _repartition_fragmented_dates(df, partition_cols)
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite")
        writer.partitionBy(*partition_cols).parquet(
            self._folder(batch), compression=HIGH_COMPRESSION_CODEC
        )

    def has(self, batch: MicroBatch) -> bool:
        """Return whether the micro-batch has been fully written."""
        return exists(self.spark, f"{self._folder(batch)}/{SUCCESS_MARKER}")

    def read(self) -> DataFrame | None:
        """Read the table, or return None if it has no data files yet."""
        df = read_optional(self.spark, self.path)
        if df is None:
            return None
        if self.date_column:
            df = df.withColumn(self.date_column, F.col(self.date_column).cast("date"))
        return df.drop("load")

    def _folder(self, batch: MicroBatch) -> str:
        return f"{self.path}/{batch.folder}"


def date_partition_value(column: str | None = None) -> Column:
    """Format a date as a partition value, using the Hive default for null dates or no column."""
    default_partition = F.lit("__HIVE_DEFAULT_PARTITION__")
    return (
        F.coalesce(F.col(column).cast("string"), default_partition)
        if column
        else default_partition
    )


def _repartition_fragmented_dates(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Shuffle only the date partitions that would otherwise produce small files."""
    date = date_partition_value(*partition_cols)
    dense_dates = (
        df.select(date.alias("date"), F.spark_partition_id().alias("task"))
        .groupBy("date")
        .agg(F.count("*").alias("rows"), F.count_distinct("task").alias("files"))
        .where(F.col("rows") >= F.col("files") * MIN_FILE_ROWS)
        .orderBy(F.desc("rows"))
        .take(MAX_UNSHUFFLED_DATES)
    )
    skip_shuffle = date.isin([row.date for row in dense_dates])
    return df.where(skip_shuffle).unionByName(
        df.where(~skip_shuffle).hint("rebalance", *partition_cols)
    )


def append_to_tables(
    table_dfs: Mapping[MicroBatchTable, DataFrame], batch: MicroBatch
) -> None:
    """Append a micro-batch to multiple tables concurrently."""
    if table_dfs:
        spark = next(iter(table_dfs)).spark
        concurrently(
            spark, lambda table: table.append(table_dfs[table], batch), table_dfs
        )
