"""Stream results must not depend on batching, restarts or replays. All messages are synthetic."""

import logging
import time

import pytest
from pyspark.errors import StreamingQueryException

from casework.sources.kafka import Topic
from casework.sources.streams import (
    LINE_SCHEMA,
    MicroBatchTable,
    read_lines,
    start_stream,
)
from casework.sources.tables import create_small_df
from casework.streaming import duckdb_sql
from casework.streaming.feeds import CORRECTIONS, COURT, FEEDS
from casework.streaming.late_parents import LateParentBuffer
from casework.streaming.live_counts import LiveCounts
from casework.streaming.publish import Publisher
from casework.streaming.upsert import merge_court_lines
from tests import odd_rows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import (
    case,
    case_id,
    corrections_message,
    court_message,
    make_police_record,
    crime_id,
    write_feed_batch,
    write_landing_file,
    make_batch_lines,
    police_message,
    write_tables,
)

STORED_RECORDS = {
    name: rows
    for name, rows in odd_rows.EDGE_CASE_ROWS.items()
    if name.endswith("_records")
}


@pytest.fixture
def crash(monkeypatch):
    """Run a stream until it writes to a table whose path contains `table_name`, then fail it."""

    def crash_after_write(table_name, start_query):
        original_append = MicroBatchTable.append

        def append_and_fail(self, df, load_id):
            original_append(self, df, load_id)
            if f"/{table_name}/" in f"{self.path}/":
                raise RuntimeError("planned crash")

        with monkeypatch.context() as patch:
            patch.setattr(MicroBatchTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="planned crash"):
                start_query().awaitTermination()

    return crash_after_write


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    batch_sizes, deadline = [], time.monotonic() + 120
    feed_df = read_lines(spark, write_feed_batch(tmp_path, "police", 1, ["{}"]))
    query = start_stream(
        feed_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path / "progress"),
        "1 second",
    )
    try:
        query.processAllAvailable()
        staged_path = tmp_path / "staged/police_feed.parquet/2.parquet"
        write_feed_batch(tmp_path / "staged", "police", 2, ["{}", "{}"])
        (tmp_path / "police_feed.parquet/2.parquet").hardlink_to(staged_path)
        while len(batch_sizes) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [1, 2]


def test_court_lines_stay_buffered_across_restarts_until_parent_arrives(
    spark, tmp_path, crash
):
    data_dir = write_tables(tmp_path, police_records=[make_police_record(1)])
    buffer = LateParentBuffer(spark, str(tmp_path / "room"), data_dir)

    def start_query():
        return buffer.start(data_dir, str(tmp_path / "progress"))

    write_feed_batch(
        tmp_path, "police", 1, [police_message(2), police_message(3, crime_type=None)]
    )
    write_feed_batch(tmp_path, "court", 1, map(court_message, [1, 2, 3, 3, 4]))
    start_query().awaitTermination()
    assert buffer.outcomes().where("outcome = 'orphan'").count() == 3

    write_feed_batch(tmp_path, "police", 2, [police_message(3)])
    crash("admitted", start_query)
    write_feed_batch(tmp_path, "police", 3, [police_message(3)])
    write_feed_batch(tmp_path, "court", 3, [court_message(3)])
    start_query().awaitTermination()
    assert collect_sorted_rows(
        buffer.outcomes(), "case_id", "batch_id", "outcome", "admitted_batch_id"
    ) == [
        (case_id(1), 1, "on_time", 1),
        (case_id(2), 1, "on_time", 1),
        (case_id(3), 1, "recovered", 2),
        (case_id(3), 1, "recovered", 2),
        (case_id(3), 3, "on_time", 3),
        (case_id(4), 1, "orphan", None),
    ]
    assert spark.read.parquet(f"{buffer.root}/admitted").count() == 5


def test_late_parent_outcomes_are_unchanged_by_reversed_batch_order(spark, tmp_path):
    data_dir = write_tables(tmp_path, **STORED_RECORDS)
    other_defendant = {"defendant": {"national_id": "000000021"}}
    batches_by_feed = {
        "police": [[police_message(201)], [police_message(201), police_message(202)]],
        "court": [
            map(court_message, [201, 202, 203]),
            [court_message(201, **other_defendant)],
        ],
        "corrections": [
            map(corrections_message, [201, 202, 203]),
            [corrections_message(201, **other_defendant)],
        ],
    }
    for feed, batches in batches_by_feed.items():
        for batch_id, batch in enumerate(batches, start=1):
            write_feed_batch(tmp_path, feed, batch_id, batch, in_order=False)
    buffer = LateParentBuffer(spark, str(tmp_path / "room"), data_dir, FEEDS)
    buffer.start(data_dir, str(tmp_path / "progress"), batch_limit=1).awaitTermination()

    assert_matches_sql(buffer.outcomes(), duckdb_sql.LATE_PARENT_OUTCOMES, data_dir)
    assert [row[-2:] for row in collect_sorted_rows(buffer.outcomes(CORRECTIONS))] == [
        ("on_time", 1),
        ("recovered", 2),
        ("orphan", None),
        ("identity_mismatch", None),
    ]


def test_late_crime_admits_buffered_case_and_corrections_record_once(spark, tmp_path):
    buffer = LateParentBuffer(spark, str(tmp_path / "room"), feeds=FEEDS)
    write_feed_batch(tmp_path, "court", 1, [court_message(1)])
    write_feed_batch(tmp_path, "corrections", 1, [corrections_message(1)])
    for batch_id, crime_numbers in enumerate([[], [1], [1]], start=1):
        write_feed_batch(
            tmp_path, "police", batch_id, map(police_message, crime_numbers)
        )
    buffer.start(
        str(tmp_path), str(tmp_path / "progress"), batch_limit=1
    ).awaitTermination()
    admitted_df = spark.read.parquet(str(tmp_path / "room/admitted_stays"))
    assert collect_sorted_rows(admitted_df, "payload") == [(corrections_message(1),)]


def test_live_counts_include_late_reports_and_ignore_duplicates(spark, tmp_path, crash):
    live_counts = LiveCounts(spark, str(tmp_path / "live"))
    no_location_report = police_message(2, location=None)
    source = write_feed_batch(
        tmp_path,
        "police",
        1,
        [police_message(1), police_message(1), no_location_report],
    )

    def start_query():
        return live_counts.start(source, str(tmp_path / "progress"))

    crash("seen", start_query)
    late_report = police_message(3, crime_date="2001-01-01T00:00:00", victim={"age": 0})
    write_feed_batch(
        tmp_path,
        "police",
        2,
        [no_location_report, police_message(1, crime_type="Fraud"), late_report],
    )
    start_query().awaitTermination()
    assert live_counts.counts().count() == 4
    assert_matches_sql(live_counts.counts(), duckdb_sql.LIVE_COUNTS, str(tmp_path))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    amendments = make_batch_lines(
        1, odd_rows.COURT_PAYLOADS + [court_message(109, verdict="Not Guilty")]
    )
    data_dir = write_tables(tmp_path, court_feed=amendments, **STORED_RECORDS)
    table_path = str(tmp_path / "cases")
    stored_df = COURT.records.read(spark, data_dir)
    expected = run_sql(duckdb_sql.LATEST_CASES, data_dir).drop_columns("action")

    for batch in (amendments[-1:], amendments[3:-1], amendments[:3]):
        merged_df = merge_court_lines(
            create_small_df(spark, batch, LINE_SCHEMA), table_path, stored_df
        )
    assert_same_rows(merged_df.select(*expected.column_names), expected)

    merged_df = merge_court_lines(
        create_small_df(spark, amendments, LINE_SCHEMA), table_path, stored_df
    )
    assert_same_rows(merged_df.select(*expected.column_names), expected)
    assert set(collect_sorted_rows(merged_df, "action")) == {("kept",)}


def test_merging_one_line_rewrites_one_bucket(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, court_records=[case(number) for number in range(100)]
    )
    stored_df = COURT.records.read(spark, data_dir)
    table_path = str(tmp_path / "cases")
    for number in (1, 200):
        amendment = make_batch_lines(
            number, [court_message(number, _ingested_at="2027-01-01T00:00Z")]
        )
        merged_df = merge_court_lines(
            create_small_df(spark, amendment, LINE_SCHEMA), table_path, stored_df
        )
    first_write, second_write = sorted(tmp_path.glob("cases/write=*"))
    assert [
        len(list(path.glob("bucket=*/*.parquet")))
        for path in (first_write, second_write)
    ] == [8, 1]
    assert collect_sorted_rows(merged_df.groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 100),
    ]


def test_publish_replay_skips_already_written_topics(spark, tmp_path, monkeypatch):
    sent, topics_to_fail = [], ["justice.court"]

    def fake_write(topic, messages_df):
        if topic.name in topics_to_fail:
            raise RuntimeError(f"planned failure of {topics_to_fail.pop()}")
        sent.append((topic.name, messages_df.count()))

    monkeypatch.setattr(Topic, "write", fake_write)
    write_landing_file(tmp_path / "landing", 1, "police", "a", police_message(1))
    write_landing_file(tmp_path / "landing", 1, "court", "a", court_message(1))
    publisher = Publisher(spark, "kafka://nowhere:9092/justice")
    paths = (str(tmp_path / "landing"), str(tmp_path / "progress"))
    with pytest.raises(StreamingQueryException, match="planned failure"):
        publisher.start(*paths).awaitTermination()
    publisher.start(*paths).awaitTermination()
    assert sent == [("justice.police", 1), ("justice.court", 1)]


def test_landed_lines_are_published_once_and_in_order(spark, tmp_path, crash, caplog):
    caplog.set_level(logging.INFO, "casework")
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "progress")
    publisher = Publisher(spark, str(tmp_path / "feeds"))
    write_landing_file(
        landing_dir, 1, "police", "b", police_message(2), "", "[1]", police_message(2)
    )
    write_landing_file(
        landing_dir,
        1,
        "police",
        "a",
        police_message(1, crime_id=" as sent "),
        '{"crime_id": ""}',
    )
    write_landing_file(landing_dir, 2, "court", "a", court_message(1))

    crash(
        "police_feed",
        lambda: publisher.start(str(landing_dir), checkpoint_dir, batch="1"),
    )
    assert set(collect_sorted_rows(publisher.published(), "feed")) == {("police",)}
    write_landing_file(
        landing_dir, "20260105T093000Z_x", "police", "a", police_message(3)
    )
    publisher.start(
        str(landing_dir), checkpoint_dir, batch="20260105T093000Z"
    ).awaitTermination()
    assert publisher.published().count() == 5
    for _ in range(2):
        publisher.start(str(landing_dir), checkpoint_dir).awaitTermination()

    published = publisher.published().orderBy("feed", "line_id").collect()
    assert [(row.feed, row.batch_id, row.message_key) for row in published] == [
        ("court", 2, case_id(1)),
        ("police", 1, " as sent "),
        ("police", 1, None),
        ("police", 1, crime_id(2)),
        ("police", 1, crime_id(2)),
        ("police", 20260105093000, crime_id(3)),
    ]
    assert len({(row.feed, row.line_id) for row in published}) == len(published)
    assert published[0].message == court_message(1)
    assert "police: published=4 unreadable=2" in caplog.text
