"""Distribute this library to the cluster's Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import casework
from casework.sources.storage import create_application_folder, write_bytes


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors with `addPyFile`.

    Skipped if the package was imported from an archive, since the executors already have it.
    """
    package_dir = Path(casework.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    staging_dir = create_application_folder(spark, "code")
    archive_path = f"{staging_dir}/{staging_dir.rpartition('/')[2]}.zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
