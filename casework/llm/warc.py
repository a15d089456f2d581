"""Build WARC 1.1 records from pages, and write and read .warc.gz files.

A records DataFrame has two binary columns. `header` holds the raw WARC header followed, for an HTTP
message, by the raw HTTP header. `payload` is the rest of the record's block. A serialised record is
the two columns followed by `RECORD_END`.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.tasks import map_batches
from casework.operators.skew import lookup_join
from casework.session import concurrently
from casework.sources.storage import glob_paths, materialize, rename

RECORD_SCHEMA = "header binary, payload binary"
RECORD_END = b"\r\n\r\n"

# The WARC 1.1 profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Below this size, a revisit record saves too little to be worth the indirection.
MIN_REVISIT_BYTES = 1000

RECORDS_PER_FILE = 10_000
UNKNOWN_DATE = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)

_BATCH_BYTES = 8 * 2**20
_READ_BYTES = 2**16
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\n\r?\n")


def build_page_records(
    pages: DataFrame,
    fetched_at: dt.datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one record per row of `page_id`, `url` and `html`, with the UTF-8 HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest page id becomes
    the response, and the others become revisit records with no payload. Rows tied for the largest
    id are all responses, and a null id sorts lowest. Null HTML is treated as empty. A missing URL
    becomes "about:blank", and control characters and spaces in a URL become "%20". Other columns
    are ignored, and empty input returns no records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", digest
    )
    duplicate_digests = (
        pages.groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
        .where(F.when(F.isnotnull("digest"), F.col("pages")) > 1)
        .drop("pages")
    )
    is_revisit = F.isnotnull("original_id") & ~F.col("page_id").eqNullSafe(
        F.col("original_id")
    )
    flagged = lookup_join(pages, materialize(duplicate_digests), "digest").withColumns(
        {"is_revisit": is_revisit, "sha1": F.sha1("payload")}
    )
    return flagged.select(
        _build_page_header(fetched_at).cast("binary").alias("header"),
        F.when(F.col("is_revisit"), F.lit(b""))
        .otherwise(F.col("payload"))
        .alias("payload"),
    )


def _build_page_header(fetched_at: dt.datetime) -> Column:
    is_revisit = F.col("is_revisit")
    size = F.length("payload")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    url = F.regexp_replace(F.nullif("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{fetched_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header)


def _format_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without joining to it."""
    digest = F.md5(F.concat_ws(" ", page_id_col, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def get_header_field(name: str) -> Column:
    """Return a WARC field's value from `header`, or null if absent. `name` is case-insensitive."""
    warc_header = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    pattern = rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r]*)"
    return F.get(F.regexp_extract_all(warc_header, F.lit(pattern), 1), 0)


def describe_pages(records: DataFrame) -> DataFrame:
    """Summarise the records from `build_page_records`, resolving revisits to their responses.

    Returns `page_id`, `record_type`, `refers_to` (the response's page id for a revisit, else null),
    `payload_bytes` and `payload_digest` (hexadecimal SHA-1). The last two are computed from the
    response's payload, not taken from a header, and are null if the response is missing.
    """
    metadata = materialize(
        records.select(
            get_header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            get_header_field("WARC-Type").alias("record_type"),
            get_header_field("WARC-Record-ID").alias("record_id"),
            get_header_field("WARC-Refers-To").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = metadata.where(is_revisit).select(
        "page_id", "record_type", "response_id"
    )
    non_revisits = metadata.where(~is_revisit).drop("response_id")
    responses = (
        non_revisits.drop("record_type")
        .withColumnsRenamed({"page_id": "refers_to", "record_id": "response_id"})
        .join(revisits.select("response_id").distinct(), "response_id")
        .dropDuplicates(["response_id"])
    )
    resolved = lookup_join(revisits, materialize(responses), "response_id")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write records to .warc.gz files in a new directory, one gzip member per record.

    Uses Spark's text writer, so any file system works and task retries leave no duplicate files.
    That writer appends a separator to each row, so each member's trailing zero byte is stripped and
    then restored by using a zero byte as the separator.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _compress_gzip_member(record.as_buffer())[:-1]
                for record in batch.column(0)
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    spark = records.sparkSession
    serialised = records.select(F.concat("header", "payload", F.lit(RECORD_END)))
    members = map_batches(serialised, compress, "member binary").select(
        F.col("member").cast("string")
    )
    writer = members.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")
    concurrently(
        spark,
        lambda file: rename(spark, file, f"{file.removesuffix('.txt')}.warc.gz"),
        glob_paths(spark, f"{output_dir}/part-*.txt"),
    )


def _compress_gzip_member(record: pa.Buffer) -> bytes:
    """Gzip a record, ensuring that the output ends with a zero byte.

    A gzip member ends with its uncompressed size, whose last byte is 0 below 16 MB. If that byte is
    nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def read_warc(spark: SparkSession, input_path: str) -> DataFrame:
    """Read records, with their source `file`, from the .warc and .warc.gz files at `input_path`.

    Each file is read by one task, which holds its raw bytes (2 GB at most) in memory and
    decompresses one batch of records at a time. A corrupt or truncated file fails the job with an
    error naming the file.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    for headers, payloads in _batch_records(
                        _parse_records(content.as_py())
                    ):
                        files = [path] * len(headers)
                        yield pa.record_batch(
                            {"header": headers, "payload": payloads, "file": files}
                        )
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"{path} is not a sound WARC file: {error}"
                    ) from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(input_path).select("path", "content")
    return map_batches(files, parse, f"{RECORD_SCHEMA}, file string")


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), _READ_BYTES)
    while version := stream.readline():
        header = b"".join([version, *_read_header_lines(stream)])
        length = _CONTENT_LENGTH.search(header)
        if not version.startswith(b"WARC/") or not length:
            raise ValueError("a record has no version or no length")
        block = stream.read(int(length[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its length says")
        blank_line = _HTTP_CONTENT_TYPE.search(header) and _BLANK_LINE.search(block)
        payload_start = blank_line.end() if blank_line else 0
        yield header + block[:payload_start], block[payload_start:]


def _read_header_lines(stream: io.BufferedIOBase) -> Iterator[bytes]:
    for line in stream:
        yield line
        if line == b"\r\n":
            return


def _batch_records(
    records: Iterator[tuple[bytes, bytes]],
) -> Iterator[tuple[list, list]]:
    headers, payloads, size = [], [], 0
    for header, payload in records:
        headers.append(header)
        payloads.append(payload)
        size += len(header) + len(payload)
        if size >= _BATCH_BYTES:
            yield headers, payloads
            headers, payloads, size = [], [], 0
    if headers:
        yield headers, payloads
