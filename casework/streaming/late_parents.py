"""Buffer lines that arrive before their parent record, and admit them once it arrives.

Reported outcomes depend on the batch IDs of all lines received so far, not on the order in which
the stream processed them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.operators.frames import union_all, repartition_small_scan
from casework.operators.history import matching, narrow_history
from casework.operators.skew import lookup_join
from casework.sources.storage import materialize, scratch_scope
from casework.sources.streams import (
    MicroBatch,
    MicroBatchTable,
    get_feed_location,
    read_lines,
    start_stream,
)
from casework.sources.table_set import WITHDRAWN, TableSpec, TableSet
from casework.sources.tables import create_empty_df
from casework.streaming.feeds import CORRECTIONS, COURT, POLICE, FeedSpec
from casework.streaming.quality import get_valid_lines
from casework.streaming.triage import MISMATCH, ORPHAN

ON_TIME, RECOVERED = "on_time", "recovered"

# Directories of admitted lines, which an ingest job can read instead of the raw feeds.
ADMITTED_TABLE_NAMES = {COURT: "admitted", CORRECTIONS: "admitted_stays"}

_TABLES = (
    TableSpec("lines", None, ("own_id", "linked_id")),
    TableSpec("held", None, ("linked_id",), True),
)
_LINE_KEY_COLUMNS = ("feed", "line_id")
_LINE_SCHEMA = "feed string, line_id long, batch_id long, own_id string, linked_id string, person string"
_MIN_BATCH_ID = -(1 << 63)


@dataclass(frozen=True)
class LateParentBuffer:
    """Buffers lines of `feeds` (listed parents first) in tables under `root`, with no expiry.

    `lines` stores the IDs of every valid line, and `held` stores the lines still pending. A line
    is admitted once, when its parent is admitted and, where required, has the same national ID.
    """

    spark: SparkSession
    root: str
    stored: str | None = None
    feeds: Sequence[FeedSpec] = (POLICE, COURT)

    def start(
        self,
        source_prefix: str,
        checkpoint: str,
        trigger_interval: str | None = None,
        batch_limit: int | None = None,
    ) -> StreamingQuery:
        """Start a single streaming query over the feeds under a directory or topic prefix."""
        lines = union_all(
            read_lines(
                self.spark,
                get_feed_location(self.spark, source_prefix, name),
                batch_limit,
            ).select(F.lit(name).alias("feed"), "*")
            for name in (feed.name for feed in self.feeds)
        )
        return start_stream(lines, self, checkpoint, trigger_interval)

    def __call__(self, lines: DataFrame, micro_batch: MicroBatch) -> None:
        tables = self._tables()
        if tables.has(micro_batch):
            return
        with scratch_scope(self.spark):
            incoming_df = materialize(
                union_all(_extract_valid_line_keys(lines, feed) for feed in self.feeds)
            )
            new_rows = {"lines": incoming_df.drop("payload")}
            known_df = self._known(tables).unionByName(new_rows["lines"])
            outcome_dfs = [
                self._admit(feed, incoming_df, known_df, tables, micro_batch)
                for feed in self.feeds[1:]
            ]
            was_held = F.col("was_held")
            is_admitted = F.isnotnull("admitted_batch_id")
            pending_df = union_all(outcome_dfs).where(~was_held & ~is_admitted)
            new_rows["held"] = pending_df.select(*incoming_df.columns)
            new_rows[WITHDRAWN] = (
                union_all(outcome_dfs)
                .where(was_held & is_admitted)
                .select(*_LINE_KEY_COLUMNS)
            )
            tables.append(new_rows, micro_batch.mark)

    def outcomes(self, feed: FeedSpec = COURT) -> DataFrame:
        """Return every valid line of a feed so far, with its outcome and `admitted_batch_id`."""
        known_df = self._known(self._tables())
        return self._judge(
            _filter_by_feed(known_df, feed), feed, known_df, lambda df, _: df
        ).select(
            "line_id",
            "batch_id",
            F.col("own_id").alias(feed.key),
            F.col("linked_id").alias(feed.link.column),
            "outcome",
            "admitted_batch_id",
        )

    def _admit(
        self,
        feed: FeedSpec,
        incoming_df: DataFrame,
        known_df: DataFrame,
        tables: TableSet,
        micro_batch: MicroBatch,
    ) -> DataFrame:
        """Classify a feed's new lines and affected buffered lines, and write the admitted ones."""
        lines = _filter_by_feed(incoming_df, feed).withColumn("was_held", F.lit(False))
        if (held_df := tables.read("held")) is not None:
            affected_df = matching(
                _filter_by_feed(held_df, feed),
                _get_affected_ids(feed.link.parent, incoming_df, known_df),
            )
            lines = materialize(
                lines.unionByName(affected_df.withColumn("was_held", F.lit(True)))
            )
        outcome_df = materialize(self._judge(lines, feed, known_df, narrow_history))
        target = MicroBatchTable(
            self.spark, f"{self.root}/{ADMITTED_TABLE_NAMES[feed]}"
        )
        if not target.has(micro_batch):
            admitted_df = outcome_df.where(F.isnotnull("admitted_batch_id"))
            target.append(
                admitted_df.select("line_id", "batch_id", "payload"), micro_batch
            )
        return outcome_df

    def _judge(
        self,
        lines: DataFrame,
        feed: FeedSpec,
        known_df: DataFrame,
        prune_history: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Add `outcome` and `admitted_batch_id` based on the earliest admitted parent row."""
        if feed.link is None:
            return lines.withColumn("admitted_batch_id", F.col("batch_id"))
        parent = feed.link.parent
        parent_keys_df = lines.select(F.col("linked_id").alias("own_id"))
        stored_df = parent.records.read_or_empty(self.spark, self.stored).select(
            *parent.id_columns, F.lit(_MIN_BATCH_ID)
        )
        stored_df = prune_history(
            stored_df.toDF("own_id", "person", "ingested_at", "admitted_batch_id"),
            parent_keys_df,
        )
        streamed_df = self._judge(
            prune_history(_filter_by_feed(known_df, parent), parent_keys_df),
            parent,
            known_df,
            prune_history,
        )
        aggregations = [F.min("admitted_batch_id").alias("arrival")]
        rejection_reason = F.when(F.isnull("arrival"), ORPHAN)
        if feed.link.same_person:
            sort_key = F.struct(
                "admitted_batch_id", "ingested_at", "batch_id", "line_id"
            )
            aggregations.append(F.min_by("person", sort_key).alias("of_parent"))
            rejection_reason = rejection_reason.when(
                ~F.equal_null("person", "of_parent"), MISMATCH
            )
        parents_df = (
            union_all([stored_df, streamed_df.where(F.isnotnull("admitted_batch_id"))])
            .groupBy(F.col("own_id").alias("linked_id"))
            .agg(*aggregations)
        )
        arrival_status = F.when(
            F.col("arrival") <= F.col("batch_id"), ON_TIME
        ).otherwise(RECOVERED)
        return lookup_join(lines, parents_df, "linked_id").select(
            *lines.columns,
            F.coalesce(rejection_reason, arrival_status).alias("outcome"),
            F.when(rejection_reason.isNull(), F.greatest("batch_id", "arrival")).alias(
                "admitted_batch_id"
            ),
        )

    def _tables(self) -> TableSet:
        return TableSet.open(self.spark, self.root, _TABLES, identity=_LINE_KEY_COLUMNS)

    def _known(self, tables: TableSet) -> DataFrame:
        lines = tables.read("lines")
        return create_empty_df(self.spark, _LINE_SCHEMA) if lines is None else lines


def _extract_valid_line_keys(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    return get_valid_lines(
        repartition_small_scan(_filter_by_feed(lines, feed)), feed
    ).select(
        *_LINE_KEY_COLUMNS,
        "batch_id",
        F.col(feed.key).alias("own_id"),
        feed.linked_id().alias("linked_id"),
        F.col(feed.person_id).alias("person"),
        "payload",
    )


def _get_affected_ids(
    feed: FeedSpec, incoming_df: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Return the feed's IDs that have a new line or an affected parent, as `linked_id`."""
    ids_df = _filter_by_feed(incoming_df, feed).select("own_id")
    if feed.link:
        children_df = matching(
            _filter_by_feed(known_df, feed),
            _get_affected_ids(feed.link.parent, incoming_df, known_df),
        )
        ids_df = ids_df.unionByName(children_df.select("own_id"))
    return ids_df.toDF("linked_id")


def _filter_by_feed(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    return lines.where(F.col("feed") == feed.name)
