"""Test lossless round trips of synthetic records through WARC files and the content-addressed archive."""

import gzip
import zlib

import pytest
from pyspark.sql import functions as F

from casework.llm import duckdb_sql, queries, warc
from casework.llm.archive import ContentArchive
from casework.sources.tables import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_HTML = "<p>" + "é" * 600


def test_round_trip_matches_sql(spark, odd_corpus):
    result = queries.warc_round_trip(spark, odd_corpus)
    assert_matches_sql(result, duckdb_sql.ARCHIVED_PAGES, odd_corpus)
    assert collect_sorted_rows(result.dropna(), "page_id", "refers_to") == [
        (1_000, 1_002),
        (1_001, 1_002),
    ]


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    pages = [
        (1, "a", LONG_HTML),
        (2, "b", LONG_HTML),
        (3, "c", "x" * 2**24),
        (4, "d", None),
    ]
    records = warc.build_page_records(
        create_small_df(spark, pages, PAGES_SCHEMA).coalesce(1)
    )
    warc.write_warc(records, str(tmp_path / "files"), records_per_file=3)
    files = sorted(tmp_path.glob("files/*.warc.gz"))
    members = []
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(files) == 2
    expected_records = [
        header + payload + b"\r\n\r\n"
        for header, payload in collect_sorted_rows(records)
    ]
    assert sorted(filter(None, members)) == expected_records
    for record in expected_records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert_same_rows(
        warc.read_warc(spark, str(tmp_path / "files")).drop("file"), records
    )


def make_external_record(header_fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


EXTERNAL_RECORDS = [
    make_external_record(
        b"WARC-Type: warcinfo\r\nX-Odd:\t \xff kept", b"software: none\r\n"
    ),
    make_external_record(
        b"Content-Type: application/http", b"HTTP/1.0 200 OK\nA: b\n\n\x00\xfe\r\n\r\n"
    ),
    make_external_record(b"warc-type: resource", b"\x00\xfe\r\n\r\n"),
    *[make_external_record(b"WARC-Type: metadata", b"")] * 30,
]


def test_raises_on_truncated_file_and_corrupt_payload(spark, tmp_path):
    # Deliberately truncate a file and corrupt a payload.
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[0][:-6])
    with pytest.raises(Exception, match="cut.warc is not a sound WARC file"):
        warc.read_warc(spark, str(tmp_path)).collect()

    valid_archive, corrupt_archive = (
        ContentArchive(spark, str(tmp_path / name)) for name in ("sound", "damaged")
    )
    valid_archive.add(
        create_small_df(spark, [(b"header", b"payload")], warc.RECORD_SCHEMA)
    )
    valid_archive.table("headers").write.parquet(f"{corrupt_archive.folder}/headers")
    corrupt_payloads = valid_archive.table("payloads").withColumn(
        "payload", F.lit(b"paylord")
    )
    corrupt_payloads.write.parquet(f"{corrupt_archive.folder}/payloads")
    with pytest.raises(Exception, match="missing or damaged payload"):
        corrupt_archive.records().collect()


def test_raises_on_payload_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "casework.llm.archive.payload_digest", lambda: F.substring("payload", 1, 1)
    )
    records = create_small_df(spark, [(b"1", b"ab"), (b"2", b"ac")], warc.RECORD_SCHEMA)
    with pytest.raises(Exception, match="two payloads for 61"):
        ContentArchive(spark, str(tmp_path)).add(records)
