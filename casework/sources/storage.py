"""Hadoop file system utilities and intermediate storage that tolerates executor loss.

Intermediate results are written to the shared folder configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Parquet codec for text-heavy data; uses about half the space of the default codec.
HIGH_COMPRESSION_CODEC = "zstd"

# Scratch folders created in the innermost active `scratch_scope`, or None outside a scope.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file just written by this job to its final path."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.rename(path, _get_fs_and_path(spark, new_location)[1]):
        raise OSError(f"could not rename {location} to {new_location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting any existing file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write UTF-8 text to a small file, overwriting any existing file."""
    write_bytes(spark, location, text.encode())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="casework-")
    file_system, path = _get_fs_and_path(spark, temp_folder)
    file_system.deleteOnExit(path)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def create_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    location = (
        f"{get_shared_folder(spark).rstrip('/')}/casework-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an application folder that the enclosing `scratch_scope`, if any, deletes on exit."""
    location = create_application_folder(spark, purpose)
    if (scratch_folders := _scoped_folders.get()) is not None:
        scratch_folders.append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and materialized tables created in the block.

    For jobs that write their results elsewhere. DataFrames backed by these tables must not be
    used after the block exits.
    """
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for location in scratch_folders:
            file_system, path = _get_fs_and_path(spark, location)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitions and order."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics,
    which downstream steps use to choose between a broadcast and a shuffle.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
