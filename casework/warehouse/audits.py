"""Data quality audits for records that the warehouse silently drops, duplicates or merges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import union_all
from casework.operators.skew import salted_join
from casework.sources.records import Records
from casework.sources.tables import create_small_df
from casework.warehouse import layout
from casework.warehouse.star import read_star


def broken_links(records: Records) -> DataFrame:
    """Find unmatched records that yield no case, and corrections records with a defendant mismatch.

    Returns one row per `problem`, `own_id` and `linked_id`. A case's defendant is taken from its
    earliest ingested row.
    """
    crime_ids_df = (
        records.police.select(F.col("crime_id").alias("linked_crime_id"))
        .dropna()
        .distinct()
    )
    links_df = records.court.select("case_id", "linked_crime_id")
    unprosecuted_df = crime_ids_df.join(
        links_df.drop("case_id").distinct(), "linked_crime_id", "left_anti"
    )
    orphan_cases_df = salted_join(
        links_df,
        crime_ids_df.withColumn("found", F.lit(True)),
        "linked_crime_id",
        "left",
        hot_left=records.hot.crimes_in_court,
    ).where(F.isnull("found"))

    defendants_df = records.court.groupBy(F.col("case_id").alias("linked_case_id")).agg(
        F.min_by("defendant_national_id", "ingested_at").alias("case_defendant"),
        F.lit(True).alias("found"),
    )
    is_same_defendant = F.col("defendant_national_id") == F.col("case_defendant")
    unmatched_corrections_df = salted_join(
        records.corrections.select(
            "record_id", "linked_case_id", "defendant_national_id"
        ),
        defendants_df,
        "linked_case_id",
        "left",
        hot_left=records.hot.cases_in_corrections,
    ).where(~F.coalesce(is_same_defendant, F.lit(False)))
    corrections_problem = F.when(F.isnull("found"), "record_without_case").otherwise(
        "defendant_mismatch"
    )

    def build_report(
        df: DataFrame, problem: Column, id_col: str, linked_id_col: Column | str
    ) -> DataFrame:
        return df.select(problem, id_col, linked_id_col).toDF(
            "problem", "own_id", "linked_id"
        )

    null_linked_id = F.lit(None).cast("string")
    return union_all(
        [
            build_report(
                unprosecuted_df,
                F.lit("crime_without_case"),
                "linked_crime_id",
                null_linked_id,
            ),
            build_report(
                orphan_cases_df, F.lit("case_without_crime"), *links_df.columns
            ).distinct(),
            build_report(
                unmatched_corrections_df,
                corrections_problem,
                "record_id",
                "linked_case_id",
            ).distinct(),
        ]
    )


def spine_fanout(records: Records) -> DataFrame:
    """Find crimes that fan out to multiple fact rows and count how many rows are duplicates.

    Row counts are derived by multiplying per-ID counts, without materializing the fan-out.
    """
    corrections_counts_df = records.corrections.groupBy(
        F.col("linked_case_id").alias("case_id")
    ).agg(
        F.count("*").alias("stay_rows"), F.count_distinct("record_id").alias("stay_ids")
    )
    court_counts_df = records.court.groupBy(
        F.col("linked_crime_id").alias("crime_id"), "case_id"
    ).agg(F.count("*").alias("copies"))
    crime_fanout_df = (
        salted_join(
            court_counts_df,
            corrections_counts_df,
            "case_id",
            "left",
            hot_left=records.hot.cases_in_court,
        )
        .fillna(1, ["stay_rows", "stay_ids"])
        .groupBy("crime_id")
        .agg(
            F.sum("copies").alias("court_rows"),
            F.count("*").alias("distinct_case_ids"),
            F.sum(F.col("copies") * F.col("stay_rows")).alias("rows_per_report"),
            F.sum("stay_ids").alias("distinct_rows"),
        )
    )
    police_counts_df = records.police.groupBy("crime_id").agg(
        F.count("*").alias("police_rows")
    )
    spine_rows = F.col("police_rows") * F.col("rows_per_report")
    return (
        police_counts_df.join(crime_fanout_df, "crime_id")
        .where(spine_rows > 1)
        .select(
            "crime_id",
            "police_rows",
            "court_rows",
            "distinct_case_ids",
            spine_rows.alias("spine_rows"),
            (spine_rows - F.col("distinct_rows")).alias("surplus_rows"),
        )
    )


def find_shared_national_ids(police_df: DataFrame, court_df: DataFrame) -> DataFrame:
    """Find national IDs with conflicting names or birth dates; dimensions treat each as one person."""
    columns = ("role", "national_id", "name", "birth_date")
    victims_df = police_df.select(
        F.lit("victim"),
        "victim_national_id",
        "victim_full_name",
        "victim_date_of_birth",
    )
    defendants_df = court_df.select(
        F.lit("defendant"),
        "defendant_national_id",
        "defendant_name",
        "defendant_date_of_birth",
    )
    return (
        union_all([victims_df.toDF(*columns), defendants_df.toDF(*columns)])
        .where(F.isnotnull("national_id"))
        .groupBy("role", "national_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_distinct("birth_date").alias("distinct_birth_dates"),
        )
        .where((F.col("distinct_names") > 1) | (F.col("distinct_birth_dates") > 1))
    )


def check_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct keys and dangling fact foreign keys for each written warehouse table.

    Primary and foreign keys are unioned and aggregated together, so the fact table is scanned
    instead of being joined fifteen times.
    """
    primary_keys = {layout.FACT: layout.FACT_KEY} | {
        dim.name: dim.key for dim in layout.DIMENSIONS
    }
    table_index_rows = [(layout.TABLES.index(name),) for name in tables]
    key_dfs = [
        create_small_df(spark, table_index_rows, "table int, key long, own boolean")
    ]
    key_dfs += [
        tables[name].select(*_build_key_audit_columns(name, primary_keys[name], True))
        for name in tables
    ]
    if layout.FACT in tables:
        foreign_key_structs = [
            F.struct(*_build_key_audit_columns(key.dimension.name, key.name, False))
            for key in layout.FOREIGN_KEYS
        ]
        key_dfs.append(
            tables[layout.FACT].select(F.inline(F.array(*foreign_key_structs)))
        )
    key_exists = F.isnotnull("key") & (F.col("rows") > 0)
    is_dangling = F.isnotnull("key") & (F.col("rows") == 0)
    return (
        union_all(key_dfs)
        .groupBy("table", "key")
        .agg(F.count_if("own").alias("rows"), F.count_if(~F.col("own")).alias("uses"))
        .groupBy(F.get(F.lit(list(layout.TABLES)), "table").alias("table_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(key_exists).alias("distinct_keys"),
            F.sum(F.when(is_dangling, F.col("uses")).otherwise(0)).alias(
                "dangling_keys"
            ),
        )
    )


def find_integrity_errors(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Return error messages for missing tables and `check_keys` violations, or an empty list."""
    tables = read_star(spark, warehouse_dir)
    stats_by_table = {
        row.table_name: row for row in check_keys(spark, tables).collect()
    }
    errors = [f"{name} is missing" for name in layout.TABLES if name not in tables]
    for name in tables:
        stats = stats_by_table[name]
        if stats.distinct_keys != stats.row_count:
            errors.append(
                f"{name} has {stats.row_count} rows but {stats.distinct_keys} keys"
            )
        if stats.dangling_keys:
            errors.append(f"{name} lacks the rows of {stats.dangling_keys} fact keys")
    return errors


def _build_key_audit_columns(
    table_name: str, key_col: str, is_primary_key: bool
) -> list[Column]:
    table_index = F.lit(layout.TABLES.index(table_name))
    return [
        table_index.alias("table"),
        F.col(key_col).alias("key"),
        F.lit(is_primary_key).alias("own"),
    ]
