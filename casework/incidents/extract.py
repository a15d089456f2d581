"""Read and clean the police extract. Exact duplicate rows count as one incident."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.dates import date_from_parts, is_weekend
from casework.functions.text import null_if_missing, coalesce_unknown
from casework.operators.frames import require_columns
from casework.operators.resolve import deduplicate_and_select
from casework.sources.csv_files import read_csv
from casework.sources.tables import read_parquet

log = logging.getLogger(__name__)

# Keep these as strings; schema inference would drop leading zeros from IDs and add a date to times.
TYPE_OVERRIDES = {"victim_national_id": "string", "crime_time": "string"}

# Columns that identify people, the source or the time of day. They are dropped if present.
PII_COLUMNS = (
    "officer_id",
    "officer_name",
    "badge_number",
    "victim_national_id",
    "victim_full_name",
    "victim_date_of_birth",
    "source_system",
    "_data_quality_flag",
    "_ingested_at",
    "lookup_name",
    "crime_date_only",
    "crime_time",
)

_NUMERIC_COLUMN_TYPES = {
    "latitude": "double",
    "longitude": "double",
    "crime_year": "int",
    "crime_month": "int",
    "crime_day": "int",
}


def import_extract(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    type_overrides: Mapping[str, str] = TYPE_OVERRIDES,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite a Parquet table with the raw rows of a CSV file or directory, and return it.

    The jobs read an extract several times, so this avoids re-parsing the CSV. See `read_csv`.
    """
    read_csv(spark, csv_path, type_overrides, multiline).write.mode(
        "overwrite"
    ).parquet(table_path)
    imported_df = read_parquet(spark, table_path)
    log.info(
        "imported %d rows of %d columns", imported_df.count(), len(imported_df.columns)
    )
    return imported_df


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract from Parquet, or from CSV (header, inferred schema) if `path` ends in .csv.

    One non-numeric value makes a column infer as string, so the numeric model inputs are cast.
    """
    is_csv = path.rstrip("/").lower().endswith(".csv")
    extract_df = (
        read_csv(spark, path, TYPE_OVERRIDES) if is_csv else read_parquet(spark, path)
    )
    required_columns = [
        "crime_id",
        "victim_nationality",
        "narrative",
        *_NUMERIC_COLUMN_TYPES,
    ]
    require_columns(extract_df, required_columns, "the police extract")
    numeric_casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in _NUMERIC_COLUMN_TYPES.items()
    }
    return extract_df.withColumns(numeric_casts)


def clean_extract(extract_df: DataFrame) -> DataFrame:
    """Deduplicate incidents, drop PII, normalise missing values and add day-of-week columns."""
    incidents_df = deduplicate_and_select(
        extract_df, *extract_df.drop(*PII_COLUMNS).columns
    )
    string_columns = [name for name, dtype in incidents_df.dtypes if dtype == "string"]
    crime_date = date_from_parts("crime_year", "crime_month", "crime_day")
    return incidents_df.withColumns(
        {name: null_if_missing(name) for name in string_columns}
    ).withColumns(
        {
            "victim_nationality": coalesce_unknown("victim_nationality"),
            "narrative": F.coalesce("narrative", F.lit("")),
            "day_of_week": F.dayofweek(crime_date),
            "is_weekend": is_weekend(crime_date).cast("int"),
        }
    )
