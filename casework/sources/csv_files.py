"""Read and write RFC 4180 CSV, with options that round-trip any string losslessly.

Null is written as an empty field and the empty string as `""`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so limit the file size.
_ROWS_PER_FILE = 2_000_000
# The reader parses this `nullValue` sentinel and unquoted empty fields as null. The default (empty
# string) would also turn `""` into null. These Unicode noncharacters never occur in real text.
_SENTINEL_TEXT = "﷐﷑"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as CSV, overwriting `path`. Use `single_file` only if it fits in one task."""
    writer = (df.repartition(1) if single_file else df).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, validating each file's header against the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True
    )
    return reader.csv(
        path, nullValue=_SENTINEL_TEXT, enforceSchema=False, mode="FAILFAST"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, str] | None = None,
    has_line_breaks: bool = True,
) -> DataFrame:
    """Read external CSV with a header, inferring the line separator and undeclared column types.

    If `has_line_breaks` is False, large files are split across tasks; otherwise one task reads
    each file. Schema inference needs an extra pass and is skipped if all types are declared.
    """
    declared_types = declared_types or {}
    options = {
        **_CSV_OPTIONS,
        "multiLine": has_line_breaks,
        "nullValue": _SENTINEL_TEXT,
    }
    source_df = spark.read.options(**options).csv(path)
    if not declared_types.keys() >= set(source_df.columns):
        source_df = spark.read.options(**options, inferSchema=True).csv(path)
    fields = [
        StructField(name, DataType.fromDDL(declared_types.get(name, dtype)))
        for name, dtype in source_df.dtypes
    ]
    return spark.read.options(**options, enforceSchema=False).csv(
        path, StructType(fields)
    )
