"""Shared CLI helpers for path options, streaming options and output."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS, FAILURE = 0, 1

CommandHandler = Callable[[SparkSession, argparse.Namespace], int | None]

# Each option accepts a path on any Hadoop file system, unless its help text says otherwise.
PATH_OPTIONS = {
    "landing": "folder of landed batches, batch_ID/FEED/*.jsonl",
    "feeds": "folder of the tables police_feed and so on, or kafka://HOST:PORT/PREFIX",
    "source": "Parquet table of one feed's lines; for a stream also kafka://HOST:PORT/TOPIC",
    "checkpoint": "folder in which the stream keeps its progress",
    "state": "folder of the job's own tables",
    "lake": "folder of the bronze, silver and gold layers",
    "stored": "folder of the earlier records, the tables police_records and so on",
    "warehouse": "folder of the star schema",
    "results": "folder of the model job's seven tables",
    "document": "JSON file to write",
    "serving": "folder of the serving tables",
    "export": "folder to hold one CSV folder per table",
    "site": "folder to hold the lake, checkpoints, warehouse, model results and serving tables",
    "extract": "police extract: Parquet, or CSV if the name ends in .csv",
    "csv": "CSV file or folder with a header",
    "table": "Parquet table to write",
    "charts": "folder to hold one Parquet table per chart; without it the first rows are printed",
    "stop-words": "Parquet table with a column `word`; by default Spark's English list",
    "models": "folder of the saved incident models",
    "rows": "Parquet table with the columns latitude and longitude",
    "labelled": "Parquet table to write",
    "output": "Parquet table to write; without it the first rows are printed",
}

_MAX_PRINTED_ROWS = 200


def add_command(
    subparsers,
    name: str,
    handler: CommandHandler,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> argparse.ArgumentParser:
    """Register a subcommand with the given `PATH_OPTIONS`, using the handler's docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for path_option in (*required, *optional):
        is_required = path_option in required
        parser.add_argument(
            f"--{path_option}", required=is_required, help=PATH_OPTIONS[path_option]
        )
    return parser


def add_stream_options(parser: argparse.ArgumentParser) -> None:
    """Add the trigger interval and micro-batch size options."""
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a micro-batch every "10 seconds", say; else take what is waiting',
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="most files or Kafka records per micro-batch",
    )


def write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Overwrite the Parquet table at `output_path`, or print the first rows if no path is given."""
    if output_path:
        df.write.mode("overwrite").parquet(output_path)
    else:
        df.show(_MAX_PRINTED_ROWS, truncate=False)
