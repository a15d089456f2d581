"""CLI commands for building the warehouse, training models and exporting to downstream systems."""

from __future__ import annotations

import datetime as dt
import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from casework.cli.options import FAILURE, SUCCESS, add_command, write_or_show
from casework.models.export import export_metrics
from casework.models.job import DEFAULT_SETTINGS, ModelSettings, run_case_models
from casework.plans.refresh import Site, refresh
from casework.serving.csv_export import export_csv
from casework.serving.load import ERROR, load_audit, load_serving
from casework.sources.records import Records, read_records
from casework.streaming.lake import Lake
from casework.warehouse import audits
from casework.warehouse.build import write_warehouse
from casework.warehouse.update import update_warehouse

RECORD_AUDITS = {
    "links": audits.broken_links,
    "fanout": audits.spine_fanout,
    "shared-ids": lambda records: audits.find_shared_national_ids(
        records.police, records.court
    ),
}


def add_commands(subparsers) -> None:
    _add_measures_option(
        add_command(subparsers, "build", build, ["warehouse"], ["stored", "lake"])
    )
    parser = add_command(
        subparsers, "update", update, ["warehouse"], ["stored", "lake"]
    )
    parser.add_argument(
        "--since",
        type=dt.datetime.fromisoformat,
        metavar="TIME",
        help="no new record is stamped earlier, 2026-01-05T00:00Z, say; else all are looked at",
    )
    add_command(subparsers, "verify", verify, ["warehouse"])
    parser = add_command(
        subparsers, "audit", audit, optional=["stored", "lake", "output"]
    )
    parser.add_argument("audit", choices=RECORD_AUDITS)

    _add_model_options(
        add_command(subparsers, "train", train, ["warehouse", "results"])
    )
    add_command(subparsers, "export-metrics", write_metrics, ["results", "document"])
    parser = add_command(
        subparsers, "serve", serve, ["warehouse", "serving"], ["results"]
    )
    _add_measures_option(parser)
    parser = add_command(subparsers, "export-csv", write_csv, ["warehouse", "export"])
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="one file per table; for small warehouses only",
    )

    parser = add_command(
        subparsers, "refresh", refresh_site, ["feeds", "site"], ["stored"]
    )
    parser.add_argument(
        "--skip-models", action="store_true", help="leave out the model job"
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=0,
        metavar="SECONDS",
        help="pause before a retry",
    )
    _add_model_options(parser)
    _add_measures_option(parser)


def _add_measures_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sentence-measures",
        action="store_true",
        help="also keep bail, fine and the sentence in months in the fact table",
    )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cluster-counts",
        type=int,
        nargs="+",
        default=DEFAULT_SETTINGS.cluster_counts,
        metavar="K",
        help="the numbers of clusters to try",
    )
    parser.add_argument(
        "--scale-features",
        action="store_true",
        help="cluster on features of unit spread",
    )
    parser.add_argument("--trees", type=int, default=DEFAULT_SETTINGS.trees)
    parser.add_argument("--max-depth", type=int, default=DEFAULT_SETTINGS.max_depth)


def _build_model_settings(options: Namespace) -> ModelSettings:
    return ModelSettings(
        tuple(options.cluster_counts),
        options.scale_features,
        options.trees,
        options.max_depth,
    )


def _records(spark: SparkSession, options: Namespace) -> Records:
    if not (options.stored or options.lake):
        raise FileNotFoundError("name the records with --stored, --lake or both")
    if options.lake:
        return Lake(spark, options.lake, options.stored).records()
    return read_records(spark, options.stored)


def build(spark: SparkSession, options: Namespace) -> int:
    """Rebuild the star schema from the stored records, the lake's gold layer, or both."""
    records = _records(spark, options)
    written = write_warehouse(records, options.warehouse, options.sentence_measures)
    return SUCCESS if written else FAILURE


def update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the warehouse with new records, preserving existing keys."""
    records = new_records = _records(spark, options)
    if options.since:
        new_records = records.where(
            F.isnull("ingested_at") | (F.col("ingested_at") >= options.since)
        )
    print(
        json.dumps(update_warehouse(records, new_records, options.warehouse).counts())
    )


def verify(spark: SparkSession, options: Namespace) -> int:
    """Check warehouse integrity, and fail on missing tables or duplicate or dangling keys."""
    errors = audits.find_integrity_errors(spark, options.warehouse)
    print("\n".join(errors) or "all keys are unique and resolve")
    return FAILURE if errors else SUCCESS


def audit(spark: SparkSession, options: Namespace) -> None:
    """List the records that the warehouse build drops, fans out or merges."""
    write_or_show(
        RECORD_AUDITS[options.audit](_records(spark, options)), options.output
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Cluster cases, train and evaluate the verdict random forest, and write seven result tables."""
    write_or_show(
        run_case_models(
            spark, options.warehouse, options.results, _build_model_settings(options)
        )
    )


def write_metrics(spark: SparkSession, options: Namespace) -> None:
    """Export a summary of the model results as a JSON document."""
    export_metrics(spark, options.results, options.document)


def serve(spark: SparkSession, options: Namespace) -> int:
    """Reload the typed serving tables, and fail if any of them could not be loaded."""
    load_results = load_serving(
        spark,
        options.warehouse,
        options.serving,
        options.results,
        options.sentence_measures,
    )
    write_or_show(load_audit(spark, load_results))
    return (
        FAILURE if any(result.status == ERROR for result in load_results) else SUCCESS
    )


def write_csv(spark: SparkSession, options: Namespace) -> int:
    """Export the warehouse as CSV with headers, and print the control totals of the files."""
    export = export_csv(spark, options.warehouse, options.export, options.single_file)
    write_or_show(export.audit())
    return FAILURE if export.failed else SUCCESS


def refresh_site(spark: SparkSession, options: Namespace) -> int:
    """Ingest pending data, rebuild the warehouse, run the models and reload the serving tables."""
    site = Site(options.feeds, options.stored, options.site)
    model_settings = None if options.skip_models else _build_model_settings(options)
    load_results = refresh(
        spark, site, model_settings, options.retry_delay, options.sentence_measures
    ).loads
    write_or_show(load_audit(spark, load_results))
    return SUCCESS if load_results else FAILURE
