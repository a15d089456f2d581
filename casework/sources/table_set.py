"""Atomic, exactly-once appends from one stream to a set of Parquet tables, with compaction."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.operators.frames import broadcast_if_small
from casework.session import concurrently
from casework.sources.manifest import Manifest
from casework.sources.storage import HIGH_COMPRESSION_CODEC, materialize, scratch_scope
from casework.sources.streams import (
    MAX_UNSHUFFLED_DATES,
    MicroBatch,
    MicroBatchTable,
    append_to_tables,
    date_partition_value,
)
from casework.sources.tables import read_paths

TARGET_FILE_BYTES = 128 * 2**20

# A date partition with this many bytes to compact justifies its own shuffle-free job.
MIN_UNSHUFFLED_BYTES = 2**19

# Number of commits between automatic compactions: hourly at one commit every ten seconds.
COMPACTION_INTERVAL = 360

# Tombstone table. Appending a key logically deletes its earlier rows from the revisable tables.
WITHDRAWN = "withdrawn"

_VERSION = "_version"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Compaction sorts by `lookup_columns` and adds bloom filters on them."""

    name: str
    date_column: str | None = None
    lookup_columns: tuple[str, ...] = ()
    is_revisable: bool = False


@dataclass(frozen=True)
class TableSet:
    """A committed snapshot of the tables at `ROOT/NAME/MEMBER`, keyed by the `identity` columns."""

    manifest: Manifest
    root: str
    member: str
    tables: Mapping[str, TableSpec]
    identity: tuple[str, ...]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        tables: Sequence[TableSpec],
        member: str = "",
        identity: tuple[str, ...] = ("line_id",),
    ) -> TableSet:
        """Open the latest snapshot, which is isolated from later commits."""
        manifest = Manifest.latest(spark, f"{root}/manifests/{member}".rstrip("/"))
        specs_by_name = {table.name: table for table in (*tables, TableSpec(WITHDRAWN))}
        return cls(manifest, root, member, specs_by_name, identity)

    def has(self, batch: MicroBatch) -> bool:
        """Return whether the micro-batch has been committed."""
        return batch.number <= self.manifest.marks.get(batch.stream_id, -1)

    def read(self, name: str, since_version: int = 0) -> DataFrame | None:
        """Read a table's active rows appended after `since_version`; None if no files match."""
        paths = [
            path
            for path in self.manifest.paths.get(name, ())
            if _parse_version(path) > since_version
        ]
        df = self._scan(name, paths)
        if df is None:
            return None
        df = df.where(F.col(_VERSION) > since_version) if since_version else df
        return df.where("_in_force").drop("_in_force", "_file", "_bytes", _VERSION)

    def append(
        self,
        table_dfs: Mapping[str, DataFrame],
        marks: Mapping[str, int],
        row_count: int | None = None,
    ) -> TableSet:
        """Append to the given tables and commit the data together with the high-water marks.

        `row_count` is the approximate number of rows appended per table.
        """
        version = self.manifest.version + 1
        batch = MicroBatch(uuid.uuid4().hex, version, row_count)
        version_col = F.lit(version).cast("long")
        versioned_dfs = {
            self._table(name): table_dfs[name].withColumn(_VERSION, version_col)
            for name in table_dfs
        }
        append_to_tables(versioned_dfs, batch)
        paths = {
            name: [*self.manifest.paths.get(name, ()), batch.folder]
            for name in table_dfs
        }
        snapshot = replace(self, manifest=self.manifest.commit(paths, marks))
        return snapshot if version % COMPACTION_INTERVAL else snapshot.compact()

    def files(self, name: str) -> DataFrame | None:
        """Return per-file stats: `file`, `partition_date`, `bytes`, `rows` and `withdrawn_rows`."""
        df = self._scan(name, self.manifest.paths.get(name, ()))
        if df is None:
            return None
        date_column = self.tables[name].date_column
        date = F.col(date_column) if date_column else F.lit(None).cast("date")
        return (
            df.groupBy("_file", date, "_bytes")
            .agg(F.count_if("_in_force"), F.count_if(~F.col("_in_force")))
            .toDF("file", "partition_date", "bytes", "rows", "withdrawn_rows")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> TableSet:
        """Compact each date's small files to about `target_bytes` and purge tombstoned rows.

        Other files are not rewritten. Row counts are validated before the commit, so a failed or
        interrupted compaction leaves the tables unchanged.
        """
        names = [name for name in self.tables if name != WITHDRAWN]
        results = concurrently(
            self.manifest.spark, lambda name: self._compact(name, target_bytes), names
        )
        paths = {WITHDRAWN: []}
        retired = {WITHDRAWN: self.manifest.paths.get(WITHDRAWN, ())}
        for name, result in zip(names, results):
            paths[name], retired[name] = result
        retired_paths = [
            f"{self._table(name).path}/{path}"
            for name in retired
            for path in retired[name]
        ]
        if not retired_paths:
            return self
        return replace(
            self, manifest=self.manifest.commit(paths, retired=retired_paths)
        )

    def _compact(self, name: str, target_bytes: int) -> tuple[list[str], list[str]]:
        """Compact a table and return its active and retired paths.

        Only these paths are collected to the driver, rather than the full compaction plan.
        """
        files_df = self.files(name)
        if files_df is None:
            return [], []
        with scratch_scope(self.manifest.spark):
            plan_df = materialize(_assign_compaction_groups(files_df, target_bytes))
            paths, retired_paths = _collapse_plan_paths(plan_df)
            if retired_paths:
                paths.append(
                    self._rewrite(
                        name, retired_paths, plan_df.where("is_merged"), target_bytes
                    )
                )
        return paths, retired_paths

    def _rewrite(
        self, name: str, paths: Sequence[str], files_df: DataFrame, target_bytes: int
    ) -> str:
        """Write one file per compaction group to a new batch folder and return the folder name.

        Large date partitions are coalesced without a shuffle. The rest share a single shuffle,
        along with any that have tombstoned rows, so tombstones are joined only once per table.
        """
        spark = self.manifest.spark
        table = self.tables[name]
        partition_cols = [table.date_column] if table.date_column else []
        folder = MicroBatch(uuid.uuid4().hex, self.manifest.version + 1).folder
        location = f"{self._table(name).path}/{folder}"
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": True
            for column in table.lookup_columns
        }
        stored_df = self._stored(name, paths)
        active_df = self._with_in_force(name, stored_df).where("_in_force")
        large_date_groups = _get_large_date_group_counts(
            files_df, intact_only=bool(partition_cols)
        )

        def write_sorted(
            df: DataFrame, output_path: str, partition_by: Sequence[str] = ()
        ) -> None:
            sorted_df = df.sortWithinPartitions(
                *partition_by, *table.lookup_columns, _VERSION
            )
            writer = sorted_df.drop("_in_force", "_file", "_bytes").write.options(
                **bloom_options
            )
            writer.parquet(
                output_path, "error", list(partition_by), HIGH_COMPRESSION_CODEC
            )

        def write_date_partition(date: str) -> None:
            df = (
                stored_df.where(date_partition_value(*partition_cols) == date).drop(
                    *partition_cols
                )
                if partition_cols
                else active_df
            )
            output_path = (
                f"{location}/{table.date_column}={date}" if partition_cols else location
            )
            write_sorted(df.coalesce(large_date_groups[date]), output_path)

        if partition_cols or not large_date_groups:
            remaining_df = active_df.where(
                ~date_partition_value(*partition_cols).isin(list(large_date_groups))
            )
            remaining_files_df = files_df.where(
                ~date_partition_value("partition_date").isin(list(large_date_groups))
            )
            write_sorted(
                _repartition_by_group(remaining_df, remaining_files_df, target_bytes),
                location,
                partition_cols,
            )
        concurrently(spark, write_date_partition, large_date_groups)
        written_df = read_paths(spark, self._table(name).path, [folder])
        if (0 if written_df is None else written_df.count()) != files_df.agg(
            F.sum("rows")
        ).first()[0]:
            raise RuntimeError(f"compacting {name} would change its number of rows")
        return folder

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame | None:
        """Read all rows from `paths`, adding the `_file`, `_bytes` and `_in_force` columns."""
        df = self._stored(name, paths)
        return None if df is None else self._with_in_force(name, df)

    def _stored(self, name: str, paths: Sequence[str]) -> DataFrame | None:
        table = self.tables[name]
        df = read_paths(self.manifest.spark, self._table(name).path, paths)
        if df is None:
            return None
        derived_cols = {
            "_file": F.regexp_extract("_metadata.file_path", ".*/(load=.*)", 1),
            "_bytes": F.col("_metadata.file_size"),
        }
        if table.date_column:
            derived_cols[table.date_column] = F.col(table.date_column).cast("date")
        return df.withColumns(derived_cols).drop("load")

    def _with_in_force(self, name: str, df: DataFrame) -> DataFrame:
        paths = (
            self.manifest.paths.get(WITHDRAWN, ())
            if self.tables[name].is_revisable
            else ()
        )
        tombstones_df = self._scan(WITHDRAWN, paths) if paths else None
        if tombstones_df is None:
            return df.withColumn("_in_force", F.lit(True))
        latest_tombstones_df = tombstones_df.groupBy(*self.identity).agg(
            F.max(_VERSION).alias("_withdrawn_in")
        )
        is_active = F.coalesce(F.col(_VERSION) >= F.col("_withdrawn_in"), F.lit(True))
        joined_df = df.join(
            broadcast_if_small(latest_tombstones_df), list(self.identity), "left"
        )
        return joined_df.select(*df.columns, is_active.alias("_in_force"))

    def _table(self, name: str) -> MicroBatchTable:
        path = f"{self.root}/{name}/{self.member}".rstrip("/")
        return MicroBatchTable(self.manifest.spark, path, self.tables[name].date_column)


def _assign_compaction_groups(files_df: DataFrame, target_bytes: int) -> DataFrame:
    """Flag files to rewrite with `is_merged` and assign a 1-based `group` within each date.

    Each date's files are sorted by size and grouped by cumulative size, rounded up to a multiple
    of `target_bytes`. A multi-file group is therefore smaller than twice the target. A single-file
    group is rewritten only if it contains tombstoned rows.
    """
    size_window = Window.partitionBy("partition_date").orderBy("bytes", "file")
    group_window = Window.partitionBy("partition_date", "multiple")
    rank_window = Window.partitionBy("partition_date", "is_merged").orderBy("multiple")
    return (
        files_df.withColumn(
            "multiple", F.ceil(F.sum("bytes").over(size_window) / target_bytes)
        )
        .withColumn(
            "is_merged",
            (F.count("*").over(group_window) > 1) | (F.col("withdrawn_rows") > 0),
        )
        .withColumn("group", F.dense_rank().over(rank_window))
    )


def _get_large_date_group_counts(
    files_df: DataFrame, intact_only: bool
) -> dict[str, int]:
    """Return the number of compaction groups for each of the largest date partitions.

    If `intact_only` is set, exclude partitions with tombstoned rows.
    """
    date_stats_df = files_df.groupBy(
        date_partition_value("partition_date").alias("date")
    ).agg(
        F.max("group").alias("groups"),
        F.sum("bytes").alias("bytes"),
        F.sum("withdrawn_rows").alias("withdrawn_rows"),
    )
    if intact_only:
        date_stats_df = date_stats_df.where(F.col("withdrawn_rows") == 0)
    large_dates_df = date_stats_df.where(
        F.col("bytes") >= MIN_UNSHUFFLED_BYTES
    ).orderBy(F.desc("bytes"))
    return dict(large_dates_df.select("date", "groups").take(MAX_UNSHUFFLED_DATES))


def _repartition_by_group(
    df: DataFrame, files_df: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition rows so that each compaction group is processed by a single task."""
    total_bytes, max_groups = (
        files_df.agg(F.sum("bytes"), F.max("group")).fillna(0).first()
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(total_bytes / target_bytes), max_groups)
    # Group numbers within a date are consecutive, so each maps to a different shuffle partition.
    partition_id = F.pmod(
        F.hash("partition_date").cast("long") + F.col("group"), F.lit(num_partitions)
    )
    assignments_df = files_df.select(
        F.col("file").alias("_file"), partition_id.cast("int").alias("_task")
    )
    repartitioned_df = df.join(
        broadcast_if_small(assignments_df), "_file"
    ).repartitionById(num_partitions, "_task")
    return repartitioned_df.drop("_task")


def _collapse_plan_paths(plan_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the paths to retain and the paths to rewrite.

    A batch's files collapse to its folder path if they are all retained or all rewritten.
    """
    batch_folder = F.substring_index("file", "/", 1)
    batch_window = Window.partitionBy(batch_folder)
    can_collapse = F.min("is_merged").over(batch_window) == F.max("is_merged").over(
        batch_window
    )
    paths_df = plan_df.select(
        F.when(can_collapse, batch_folder).otherwise(F.col("file")), "is_merged"
    ).distinct()
    retained_paths, merged_paths = [], []
    for path, is_merged in sorted(paths_df.collect()):
        (merged_paths if is_merged else retained_paths).append(path)
    return retained_paths, merged_paths


def _parse_load_folder(path: str) -> str:
    return path.partition("/")[0]


def _parse_version(path: str) -> int:
    return int(_parse_load_folder(path).rpartition("-")[2])
