"""Versioned manifests for committing changes to multiple tables atomically.

A job writes new files alongside the old ones, then commits a manifest listing the active files.
Readers use the latest manifest instead of listing table directories, so they never see a partial
commit, and an interrupted job leaves only unreferenced files.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from casework.sources.storage import exists, read_text, rename, write_text


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This commit was not applied, and the job is safe to retry."""


@dataclass(frozen=True)
class Manifest:
    """A snapshot of each table's relative `paths` and the job's progress markers (`marks`)."""

    spark: SparkSession
    folder: str
    version: int = 0
    paths: Mapping[str, Sequence[str]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the latest manifest, found by binary search. Version 0 means none exists."""

        def is_missing(version: int) -> bool:
            return not exists(spark, _manifest_path(folder, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not version:
            return cls(spark, folder)
        content = json.loads(read_text(spark, _manifest_path(folder, version)))
        return cls(spark, folder, version, content["paths"], content["marks"])

    def commit(
        self,
        paths: Mapping[str, Sequence[str]],
        marks: Mapping[str, int] | None = None,
        retired: Sequence[str] = (),
    ) -> Manifest:
        """Commit the next version, merging in the given paths and progress markers.

        The `retired` files are recorded for the storage retention job, not deleted here.
        """
        content = {
            "paths": {**self.paths, **paths},
            "marks": {**self.marks, **(marks or {})},
        }
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        target_path = _manifest_path(self.folder, self.version + 1)
        write_text(
            self.spark, temp_path, json.dumps({**content, "retired": list(retired)})
        )
        if exists(self.spark, target_path):
            raise ConcurrentWriteError(f"{target_path} was written by another job")
        rename(self.spark, temp_path, target_path)
        return replace(self, version=self.version + 1, **content)

    def next_name(self) -> str:
        """Generate a folder name for the next version's files, unique to this write attempt."""
        return f"v{self.version + 1:09d}-{uuid.uuid4().hex[:12]}"


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/{version:09d}.json"
