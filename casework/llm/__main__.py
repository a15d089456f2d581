"""Run one corpus job over a folder of tables: `python -m casework.llm JOB --tables ...`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casework.cli.options import PATH_OPTIONS, write_or_show
from casework.llm import queries
from casework.session import build_session

JOBS = {
    "token-counts": queries.token_counts,
    "licences": queries.licence_scan,
    "near-duplicates": queries.simhash_groups,
    "secrets": queries.secret_scan,
    "archive": queries.warc_round_trip,
    "quality-rules": queries.quality_rules,
    "quality-scores": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "contamination": queries.benchmark_contamination,
    "packing": queries.sequence_packing,
}

# Help text for `--state`, for each job that builds a persistent table.
STATE_FOLDER_HELP = {
    "token-counts": "folder of the cache, which later runs add to",
    "archive": "new folder for the archive",
    "contamination": "folder of the positional index, which is built if it is missing",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active Spark session, creating a session if needed."""
    parser = argparse.ArgumentParser(
        prog="casework.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "--tables", required=True, help="folder of documents and so on"
        )
        subparser.add_argument("--output", help=PATH_OPTIONS["output"])
        if name in STATE_FOLDER_HELP:
            subparser.add_argument("--state", help=STATE_FOLDER_HELP[name])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(master=args.master)
    state_args = [args.state] if args.job in STATE_FOLDER_HELP else []
    write_or_show(JOBS[args.job](spark, args.tables, *state_args), args.output)


if __name__ == "__main__":
    main()
