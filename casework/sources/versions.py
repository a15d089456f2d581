"""A versioned, hash-bucketed table with bucket-level copy-on-write updates."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.manifest import Manifest
from casework.sources.storage import glob_paths
from casework.sources.tables import read_paths

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8


@dataclass(frozen=True)
class VersionedTable:
    """A snapshot of a table bucketed by the hash of its `key` column.

    An interrupted write leaves the current version unchanged. Replaced buckets remain until the
    storage retention policy deletes them.
    """

    manifest: Manifest
    path: str
    key: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, key: str) -> VersionedTable:
        """Open the latest committed version."""
        return cls(Manifest.latest(spark, f"{path}/manifests"), path, key)

    @property
    def version(self) -> int:
        """The snapshot's version number, or 0 if nothing has been committed."""
        return self.manifest.version

    def read(self, buckets: Collection[int] | None = None) -> DataFrame | None:
        """Read the given buckets (all by default), or return None if they have no data."""
        paths = [
            path
            for bucket, path in self._paths().items()
            if buckets is None or bucket in buckets
        ]
        rows = read_paths(self.manifest.spark, self.path, paths)
        return None if rows is None else rows.drop("write", "bucket")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the bucket IDs for the keys in `rows`."""
        bucket_rows = (
            rows.select(self._bucket(self.manifest.marks["buckets"]))
            .distinct()
            .collect()
        )
        return {bucket for (bucket,) in bucket_rows}

    def create(self, rows: DataFrame, row_count: int) -> VersionedTable:
        """Overwrite the table, deriving the number of buckets from the estimated `row_count`."""
        num_buckets = max(MIN_BUCKETS, math.ceil(row_count / ROWS_PER_BUCKET))
        return self._write(rows, num_buckets, self._paths())

    def replace(self, rows: DataFrame, buckets: Collection[int]) -> VersionedTable:
        """Overwrite the given buckets with `rows`, which may be derived from this snapshot."""
        return self._write(rows, self.manifest.marks["buckets"], buckets)

    def _write(
        self, rows: DataFrame, num_buckets: int, replaced_buckets: Collection[int]
    ) -> VersionedTable:
        folder = f"write={self.manifest.next_name()}"
        bucketed_df = rows.withColumn(
            "bucket", self._bucket(num_buckets)
        ).repartitionById(num_buckets, "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        written_paths = glob_paths(
            self.manifest.spark, f"{self.path}/{folder}/bucket=*"
        )
        paths = [
            path
            for bucket, path in self._paths().items()
            if bucket not in replaced_buckets
        ]
        paths += [f"{folder}/{path.rpartition('/')[2]}" for path in written_paths]
        retired_paths = [
            f"{self.path}/{path}"
            for bucket, path in self._paths().items()
            if bucket in replaced_buckets
        ]
        manifest = self.manifest.commit(
            {"rows": paths}, {"buckets": num_buckets}, retired_paths
        )
        return replace(self, manifest=manifest)

    def _paths(self) -> dict[int, str]:
        return {
            int(path.rpartition("=")[2]): path
            for path in self.manifest.paths.get("rows", ())
        }

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(num_buckets)).cast("int")
