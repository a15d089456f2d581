"""Upsert new and updated court lines into the stored cases, keeping each case's latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.frames import union_all, repartition_small_scan
from casework.operators.resolve import last_row_per_key
from casework.sources.records import COURT_RECORDS
from casework.sources.storage import materialize, scratch_scope
from casework.sources.tables import create_empty_df
from casework.sources.versions import VersionedTable
from casework.streaming.feeds import COURT
from casework.streaming.quality import get_valid_lines

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def merge_court_lines(
    lines_df: DataFrame, table_dir: str, initial_df: DataFrame
) -> DataFrame:
    """Upsert court lines into the table in `table_dir` and return the cases in the new version.

    The first version is seeded from `initial_df`. The result has one row per case, with the
    `action` taken by this merge and the row's source `line_id`. Subsequent merges read and rewrite
    only the buckets that contain the incoming cases.
    """
    table = VersionedTable.open(lines_df.sparkSession, table_dir, "case_id")
    merge_version = F.lit(table.version + 1)

    def apply_updates(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_versions(current_df, updates_df).withColumn(
            "merge", merge_version
        )

    with scratch_scope(lines_df.sparkSession):
        if table.version:
            updates_df = materialize(_extract_updates(lines_df))
            affected_buckets = table.buckets_of(updates_df)
            current_df = table.read(affected_buckets)
            current_df = (
                updates_df.limit(0)
                if current_df is None
                else current_df.drop("action", "merge")
            )
            table = table.replace(
                apply_updates(current_df, updates_df), affected_buckets
            )
        else:
            updates_df = _extract_updates(lines_df)
            estimated_rows = initial_df.select().union(lines_df.select()).count()
            table = table.create(
                apply_updates(COURT_RECORDS.conform(initial_df), updates_df),
                estimated_rows,
            )
    cases_df = table.read()
    if cases_df is None:
        return create_empty_df(
            lines_df.sparkSession, updates_df.withColumn("action", F.lit(KEPT)).schema
        )
    action = F.when(F.col("merge") == merge_version, F.col("action")).otherwise(KEPT)
    return cases_df.withColumn("action", action).drop("merge")


def _extract_updates(lines_df: DataFrame) -> DataFrame:
    """Return valid lines with a non-null `ingested_at`, mapped to the stored table's schema."""
    return (
        get_valid_lines(repartition_small_scan(lines_df), COURT)
        .where(F.isnotnull("ingested_at"))
        .withColumnsRenamed(dict(COURT_RECORDS.gold_names))
        .select(*COURT_RECORDS.columns, "line_id")
    )


def get_latest_versions(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the row with the latest `ingested_at` for each case.

    Ties go to a row with no `line_id` (one not sourced from the feed), then to the highest
    `line_id`. Merged rows retain their `line_id`, so the result does not depend on how lines are
    batched across merges.
    """
    candidates_df = union_all(
        df.withColumn("is_stored", F.lit(df is current_df))
        for df in (current_df, updates_df)
    )
    precedence = ["ingested_at", F.isnull("line_id"), "line_id", "is_stored"]
    action = (
        F.when(F.col("is_stored"), KEPT)
        .when(F.col("was_stored"), UPDATED)
        .otherwise(INSERTED)
    )
    return (
        last_row_per_key(
            candidates_df, "case_id", precedence, F.max("is_stored").alias("was_stored")
        )
        .withColumn("action", action)
        .drop("is_stored", "was_stored")
    )
