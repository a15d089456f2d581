"""Helpers for optional Parquet reads, full-refresh writes and small in-memory DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casework.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    exists,
    glob_paths,
    scratch_scope,
)

# The marker file Spark creates after committing a write, and the option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return `folder/name.parquet` if it exists, otherwise `folder/name`."""
    parquet_path = f"{folder}/{name}.parquet"
    return parquet_path if exists(spark, parquet_path) else f"{folder}/{name}"


def read_optional(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the Parquet table at `location`, or return None if it is missing or has no files."""
    return (
        _read_parquet_or_none(spark.read, location) if exists(spark, location) else None
    )


def read_paths(
    spark: SparkSession, base_path: str, paths: Sequence[str]
) -> DataFrame | None:
    """Read `paths` relative to a partitioned table's `base_path`; None if there are no files."""
    reader = spark.read.option("basePath", base_path)
    return (
        _read_parquet_or_none(reader, *[f"{base_path}/{path}" for path in paths])
        if paths
        else None
    )


def _read_parquet_or_none(reader: DataFrameReader, *locations: str) -> DataFrame | None:
    try:
        return reader.parquet(*locations)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_optional_table(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read table `name` from `folder`, or return None if it is missing."""
    return read_optional(spark, resolve_table_path(spark, folder, name))


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read the Parquet table at `location`, raising FileNotFoundError if it is missing."""
    df = read_optional(spark, location)
    if df is None:
        raise FileNotFoundError(f"no table at {location}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`, raising FileNotFoundError if it is missing."""
    return read_parquet(spark, resolve_table_path(spark, folder, name))


def overwrite_table(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite table `name` in `folder` with `df`."""
    df.write.mode("overwrite").parquet(
        f"{folder}/{name}", compression=HIGH_COMPRESSION_CODEC
    )


def read_or_materialize(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table in `folder`, computing and writing it first if no attempt has succeeded.

    Each attempt writes to its own subfolder, so partial output is never read and cannot block a
    retry. Scratch tables created by `compute` are deleted once its result is written.
    """
    if success_markers := glob_paths(spark, f"{folder}/try-*/{SUCCESS_MARKER}"):
        return spark.read.parquet(success_markers[0].removesuffix(SUCCESS_MARKER))
    location = f"{folder}/try-{uuid.uuid4().hex}"
    with scratch_scope(spark):
        df = compute()
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Columns missing from a mapping are null.

    Using Arrow produces a relation of known size that can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer prunes from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
