"""Tests for data source readers and writers. All data is synthetic."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from casework.operators.frames import SchemaError
from casework.sources import csv_files, kafka, storage
from casework.sources.manifest import ConcurrentWriteError, Manifest
from casework.sources.records import COURT_RECORDS, read_records
from casework.sources.streams import MicroBatch, MicroBatchTable, get_feed_location
from casework.sources.tables import (
    read_optional,
    read_table,
    create_small_df,
    read_or_materialize,
)
from casework.sources.versions import VersionedTable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import BASE_TIMESTAMP, case, make_police_record, write_tables
from tests.odd_rows import SPECIAL_CHARS_TEXT


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    values = [None, "", " ", SPECIAL_CHARS_TEXT, '"', '""', "\\", '\\"', "a\r\nb", "\r"]
    values += ["#", "\\N", "null"]
    df = create_small_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    csv_files.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        csv_files.read_written_csv(spark, str(tmp_path / "csv"), df.schema), df
    )


def test_read_csv_keeps_declared_types_and_splits_non_multiline_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,age\r\n" + "007,41\r\n" * 1_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = csv_files.read_csv(
            spark, str(tmp_path), {"id": "string"}, has_line_breaks=False
        )
        assert df.rdd.getNumPartitions() > 1
        assert collect_sorted_rows(df) == [("007", 41)] * 1_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_kafka_topic_is_read_from_earliest_offset(spark):
    topic = kafka.Topic.parse(
        get_feed_location(spark, "kafka://a:9092,b:9092/justice", "court")
    )
    assert topic.read_options(500) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "justice.court",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }
    loss_tolerant_topic = kafka.Topic.parse(
        get_feed_location(spark, f"kafka://a:1/b{kafka.SKIP_LOST_SUFFIX}", "court")
    )
    assert (
        loss_tolerant_topic.name,
        loss_tolerant_topic.read_options()["failOnDataLoss"],
    ) == ("b.court", "false")
    assert kafka.Topic.parse("/feeds") is None
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka.Topic.parse("kafka://a:9092")


def test_kafka_record_round_trip_preserves_line(spark):
    schema = "message_key string, payload string, batch_id long, line_id long"
    sent_df = kafka.messages_to_records(
        create_small_df(spark, [("key", SPECIAL_CHARS_TEXT, 7, 42)], schema)
    )
    kafka_metadata = {
        "partition": F.lit(1),
        "offset": F.lit(0).cast("long"),
        "timestamp": F.lit(BASE_TIMESTAMP),
    }
    received_df = sent_df.withColumns(
        {"value": F.col("value").cast("binary"), **kafka_metadata}
    )
    assert collect_sorted_rows(kafka.records_to_lines(received_df)) == [
        (42, 7, SPECIAL_CHARS_TEXT)
    ]

    headerless_df = received_df.withColumn("headers", F.slice("headers", 1, 0))
    fallback_ids = (2**62 + 1, BASE_TIMESTAMP.timestamp() // 3600)
    assert collect_sorted_rows(
        kafka.records_to_lines(headerless_df).drop("payload")
    ) == [fallback_ids]


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = MicroBatchTable(spark, str(tmp_path / "table"), "day")
    first_batch = MicroBatch("stream", 0)
    second_batch = MicroBatch("stream", 1)
    day = dt.date(2026, 1, 5)
    assert table.read() is None
    table.append(create_small_df(spark, [(1, None)], "n int, day date"), first_batch)
    assert collect_sorted_rows(table.read()) == [(1, None)]
    for attempt_rows in ([(2, None)], [(3, day)]):
        table.append(
            create_small_df(spark, attempt_rows, "n int, day date"), second_batch
        )
    assert collect_sorted_rows(table.read()) == [(1, None), (3, day)]
    assert table.has(second_batch) and not table.has(MicroBatch("another stream", 1))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable.open(spark, str(tmp_path), "id").create(spark.range(3), 0)
    buckets = table.buckets_of(table.read())
    with pytest.raises(Exception, match="planned failure"):
        table.replace(
            table.read().where(F.raise_error("planned failure").isNull()), buckets
        )
    table = VersionedTable.open(spark, str(tmp_path), "id")
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"), buckets)
    table = VersionedTable.open(spark, str(tmp_path), "id")
    assert (table.version, table.read().count()) == (2, 2)


def test_latest_manifest_is_loaded_and_stale_commit_is_rejected(spark, tmp_path):
    for version in range(10):
        manifest = Manifest.latest(spark, str(tmp_path))
        assert (manifest.version, manifest.marks.get("count", 0)) == (version, version)
        manifest.commit({}, {"count": version + 1})
    with pytest.raises(ConcurrentWriteError):
        manifest.commit({})


def test_read_optional_returns_none_for_missing_or_empty_directory(spark, tmp_path):
    assert read_optional(spark, str(tmp_path / "absent")) is None
    assert read_optional(spark, str(tmp_path)) is None


def test_only_corrections_records_are_optional(spark, tmp_path):
    data_dir = write_tables(tmp_path, police_records=[make_police_record(1)])
    with pytest.raises(FileNotFoundError, match="no court records"):
        read_records(spark, data_dir)
    write_tables(tmp_path, court_records=[case(1)])
    assert read_records(spark, data_dir).corrections.isEmpty()


def test_records_are_conformed_to_canonical_schema(spark, tmp_path):
    stored_df = read_table(
        spark, write_tables(tmp_path, court_records=[case(1)]), "court_records"
    )
    gold_df = stored_df.withColumn("verdict_date", F.col("verdict_date").cast("string"))
    gold_df = gold_df.withColumnsRenamed(
        {name: gold_name for gold_name, name in COURT_RECORDS.gold_names.items()}
    )
    assert_same_rows(COURT_RECORDS.conform(gold_df), stored_df)
    with pytest.raises(SchemaError, match="lacks required columns: verdict"):
        COURT_RECORDS.conform(stored_df.drop("verdict"))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_dir.as_uri()) for file in files)
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert list(checkpoint_dir.glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_read_or_materialize_writes_once_and_skips_incomplete_attempt(spark, tmp_path):
    # Deliberately corrupt file that simulates partial output from a killed job.
    (tmp_path / "try-0").mkdir()
    (tmp_path / "try-0" / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_sorted_rows(
        read_or_materialize(spark, str(tmp_path), lambda: spark.range(2))
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        read_or_materialize(spark, str(tmp_path), lambda: spark.range(5))
    ) == [(0,), (1,)]
    assert (tmp_path / "try-0" / "part-0.parquet").exists()
