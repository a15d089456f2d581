"""Export the warehouse as CSV for bulk loading into downstream systems."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.frames import cast_booleans_to_int, union_all
from casework.session import concurrently
from casework.sources.csv_files import read_written_csv, write_csv
from casework.sources.tables import create_empty_df, read_table
from casework.warehouse.layout import TABLES
from casework.warehouse.star import tables_folder

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = """
    table_name string, row_count long, column_count int, null_cells long, true_flags long
"""


@dataclass(frozen=True)
class CsvExport:
    """The result of an export: tables read back from CSV and the names of tables that failed."""

    spark: SparkSession
    tables: dict[str, DataFrame]
    failed: list[str]

    def audit(self) -> DataFrame:
        """Return control totals per table so downstream systems can reconcile their load."""
        totals = [_compute_control_totals(name, df) for name, df in self.tables.items()]
        return union_all([create_empty_df(self.spark, _AUDIT_SCHEMA), *totals])


def export_csv(
    spark: SparkSession,
    warehouse_path: str,
    export_path: str,
    single_file: bool = False,
) -> CsvExport:
    """Overwrite one CSV folder per table, with booleans as 1 or 0. Log and skip failed tables."""
    warehouse_path = tables_folder(spark, warehouse_path)

    def export_table(name: str) -> DataFrame | None:
        try:
            df = cast_booleans_to_int(read_table(spark, warehouse_path, name))
            write_csv(df, f"{export_path}/{name}", single_file)
            return read_written_csv(spark, f"{export_path}/{name}", df.schema)
        except Exception:
            log.exception("could not export %s", name)
            return None

    results = dict(zip(TABLES, concurrently(spark, export_table, TABLES)))
    exported = {name: df for name, df in results.items() if df is not None}
    return CsvExport(spark, exported, [name for name in TABLES if name not in exported])


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    columns = df.columns
    flag_counts = [
        F.count_if(F.col(column) == 1) for column in columns if column.endswith("_flag")
    ]
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        (F.count("*") * len(columns) - sum(map(F.count, columns))).alias("null_cells"),
        sum(flag_counts, F.lit(0).cast("long")).alias("true_flags"),
    )
