"""CLI with one subcommand per job. Exit code is 0 on success and 1 on full or partial failure."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casework.cli import analysis, feeds, tables
from casework.cli.options import FAILURE, SUCCESS
from casework.operators.frames import SchemaError
from casework.session import build_session
from casework.sources.manifest import ConcurrentWriteError

log = logging.getLogger("casework")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="casework", description="Spark jobs for police, court and prison records."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (feeds, tables, analysis):
        module.add_commands(subparsers)
    return parser
