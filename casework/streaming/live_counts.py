"""Daily crime counts per city and type that handle duplicate and late-arriving reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.operators.frames import repartition_small_scan
from casework.operators.history import narrow_history
from casework.sources.storage import cached
from casework.sources.streams import MicroBatch, read_lines, start_stream
from casework.sources.table_set import TableSpec, TableSet
from casework.sources.tables import create_empty_df
from casework.streaming.feeds import POLICE
from casework.streaming.quality import get_valid_lines

_GROUP_COLUMNS = ("event_date", "country", "city", "crime_type")
_TABLES = (TableSpec("seen", lookup_columns=("crime_id",)), TableSpec("counts"))
_COUNTS_SCHEMA = (
    "event_date date, country string, city string, crime_type string, crime_count long"
)


@dataclass(frozen=True)
class LiveCounts:
    """Maintains two tables under `root`: `seen` (crime IDs per group) and `counts` (increments).

    Lateness is unbounded, so a watermark could never evict a seen crime. The IDs are kept in a
    Parquet table rather than the state store, which would grow without bound on the executors.
    """

    spark: SparkSession
    root: str

    def start(
        self,
        source: str,
        checkpoint: str,
        trigger_interval: str | None = None,
        batch_limit: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that counts crimes from a police feed topic or directory."""
        return start_stream(
            read_lines(self.spark, source, batch_limit),
            self,
            checkpoint,
            trigger_interval,
        )

    def __call__(self, lines: DataFrame, micro_batch: MicroBatch) -> None:
        tables = self._tables()
        if tables.has(micro_batch):
            return
        reports_df = (
            get_valid_lines(repartition_small_scan(lines), POLICE)
            .select(*_GROUP_COLUMNS, "crime_id")
            .distinct()
        )
        with cached(reports_df):
            if reports_df.count() == 0:
                return
            unseen_df = reports_df
            seen_df = tables.read("seen")
            if seen_df is not None:
                seen_df = narrow_history(seen_df, reports_df.select("crime_id"))
                unseen_df = reports_df.subtract(seen_df.select(*reports_df.columns))
            with cached(unseen_df):
                increments_df = unseen_df.groupBy(*_GROUP_COLUMNS).agg(
                    F.count("*").alias("crime_count")
                )
                tables.append(
                    {"seen": unseen_df, "counts": increments_df}, micro_batch.mark
                )

    def counts(self) -> DataFrame:
        """Return the number of distinct crimes so far per day, country, city and type."""
        increments_df = self._tables().read("counts")
        if increments_df is None:
            return create_empty_df(self.spark, _COUNTS_SCHEMA)
        return increments_df.groupBy(*_GROUP_COLUMNS).agg(
            F.sum("crime_count").alias("crime_count")
        )

    def _tables(self) -> TableSet:
        return TableSet.open(self.spark, self.root, _TABLES)
