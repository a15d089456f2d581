"""Read the landing area, where source systems deliver JSON Lines files: `batch_ID/FEED/*.jsonl`.

ID is a number or a UTC timestamp such as 20260105T093000Z, with an optional `_suffix`.
Spark's partitioned layout, `batch_id=ID/feed=FEED/*.json`, is also supported.

Each file is read only once, so it must appear atomically: producers write it with a different
extension and then rename it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.operators.history import fits_broadcast
from casework.sources.storage import exists
from casework.sources.streams import MicroBatch, create_file_stream_reader

_LANDING_PATH_PATTERN = r"/batch_(?:id=)?([^/_]+)[^/]*/(?:feed=)?([^/]+)/[^/]+$"
_LINES_PER_LOAD = 1 << 40


def read_landing(
    spark: SparkSession,
    landing_path: str,
    feeds: Sequence[str],
    batch_id: str | None = None,
) -> DataFrame:
    """Stream one batch (default: all) of landing files as `text` lines with source metadata."""
    if not exists(spark, landing_path):
        raise FileNotFoundError(f"no landing area at {landing_path}")
    batch_glob = (
        "batch_*"
        if batch_id is None
        else f"batch_{{{batch_id},{batch_id}_*,id={batch_id}}}"
    )
    file_path = F.col("_metadata.file_path")
    batch_digits = F.translate(
        F.regexp_extract(file_path, _LANDING_PATH_PATTERN, 1), "TZ", ""
    )
    return (
        create_file_stream_reader(spark)
        .options(recursiveFileLookup=True, pathGlobFilter="*.{jsonl,json}")
        .text(f"{landing_path}/{batch_glob}")
        .select(
            F.regexp_extract(file_path, _LANDING_PATH_PATTERN, 2).alias("feed"),
            batch_digits.try_cast("long").alias("batch_id"),
            file_path.alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("text"),
        )
        .where(F.col("feed").isin(*feeds))
    )


def assign_line_ids(landing_df: DataFrame, micro_batch: MicroBatch) -> DataFrame:
    """Assign IDs to raw payload lines, ordered by micro-batch, batch ID, file name and position.

    A task reads each file block sequentially, which gives a line's position within its block.
    Adding the cumulative line count of preceding blocks avoids shuffling the lines to sort them.
    """
    indexed_df = landing_df.withColumn("place", F.monotonically_increasing_id())
    blocks_df = indexed_df.groupBy("feed", "batch_id", "file", "block").agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    cumulative_window = Window.partitionBy("feed").orderBy("batch_id", "file", "block")
    preceding_lines = F.sum("lines").over(cumulative_window) - F.col("lines")
    offsets_df = blocks_df.select(
        "file", "block", (preceding_lines - F.col("first_place")).alias("offset")
    )
    if fits_broadcast(blocks_df.count()):
        offsets_df = F.broadcast(offsets_df)
    line_id = F.col("place") + F.col("offset") + micro_batch.number * _LINES_PER_LOAD
    return indexed_df.join(offsets_df, ["file", "block"]).select(
        "feed", line_id.alias("line_id"), "batch_id", F.col("text").alias("payload")
    )


def unwrap_lines(landing_df: DataFrame) -> DataFrame:
    """Parse JSON envelopes with producer-assigned IDs: `{"line_id": 7, "payload": "..."}`."""
    envelope = F.from_json("text", "line_id long, payload string").alias("envelope")
    return landing_df.select("feed", "batch_id", envelope).select(
        "feed", "envelope.line_id", "batch_id", "envelope.payload"
    )
