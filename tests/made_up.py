"""Factories for synthetic test messages and records. All people, IDs and places are fictional.

Police, court and corrections records with the same number are linked and pass all validation rules.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_TIMESTAMP = dt.datetime(2026, 1, 5, 9, 30, tzinfo=dt.UTC)
LATER_TIMESTAMP = BASE_TIMESTAMP + dt.timedelta(days=1)


def get_dataset_dir(scale_factor: str) -> str:
    """Return the test dataset directory for a scale factor, such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def read_sample_table(name: str) -> pa.Table:
    return pq.read_table(f"{get_dataset_dir('sf0.001')}/{name}.parquet")


def write_tables(
    output_dir: Path, with_samples: bool = False, **tables: Sequence[dict]
) -> str:
    """Write Parquet tables using the sample schemas, optionally prepending the sf0.001 rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        sample = read_sample_table(name)
        table = pa.Table.from_pylist(list(rows), sample.schema)
        table = pa.concat_tables([sample, table]) if with_samples else table
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_batch_lines(batch_id: int, payloads: Iterable[str | None]) -> list[dict]:
    """Build the feed rows for a delivery batch, one per payload."""
    return [
        {
            "line_id": line_id,
            "batch_id": batch_id,
            "arrived_at": LATER_TIMESTAMP,
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads, start=batch_id * 10**9)
    ]


def write_feed_batch(
    feeds_root: Path,
    feed: str,
    batch_id: int,
    payloads: Iterable[str | None],
    in_order: bool = True,
) -> str:
    """Write a feed batch file whose mtime increases with `batch_id`, or decreases if not `in_order`."""
    feed_dir = feeds_root / f"{feed}_feed.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    batch_path = feed_dir / f"{batch_id}.parquet"
    schema = read_sample_table(f"{feed}_feed").schema
    pq.write_table(
        pa.Table.from_pylist(make_batch_lines(batch_id, payloads), schema), batch_path
    )
    os.utime(
        batch_path,
        (BASE_TIMESTAMP.timestamp() + (batch_id if in_order else -batch_id),) * 2,
    )
    return str(feed_dir)


def write_landing_file(
    landing_dir: Path, batch_id: int | str, feed: str, file_stem: str, *payloads: str
) -> None:
    """Write the payloads to a JSON Lines file in the landing zone."""
    path = landing_dir / f"batch_{batch_id}" / feed / f"{file_stem}.jsonl"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{payload}\n" for payload in payloads))


def crime_id(number: int) -> str:
    return f"CR-{number:032X}"


def case_id(number: int) -> str:
    return f"CASE-{number:032X}"


def record_id(number: int) -> str:
    return f"COR-{number:032X}"


def _make_message(fields: dict, overrides: dict) -> str:
    fields = {**fields, "_ingested_at": BASE_TIMESTAMP.isoformat()}
    for name, value in overrides.items():
        is_nested = isinstance(value, dict) and name in fields
        fields[name] = {**fields[name], **value} if is_nested else value
    return json.dumps(fields)


def police_message(number: int, **overrides) -> str:
    fields = {
        "crime_id": crime_id(number),
        "crime_type": "Theft",
        "crime_date": "2025-03-01T23:30:00",
        "location": {
            "country": "Norland",
            "city": "Ashby",
            "latitude": 50.5,
            "longitude": 8.25,
        },
        "arresting_officer": {"officer_id": "OFC-7", "officer_name": "Pat Test"},
        "victim": {
            "national_id": "000000010",
            "date_of_birth": "2000-02-29",
            "age": 25,
        },
        "narrative": "A bicycle was taken.",
    }
    return _make_message(fields, overrides)


def court_message(number: int, **overrides) -> str:
    fields = {
        "case_id": case_id(number),
        "linked_crime_id": crime_id(number),
        "case_status": "Closed",
        "verdict": "Guilty - Custodial",
        "verdict_date": "06/15/2025",
        "judge": {"judge_id": "JDG-7", "court_name": "Ashby Court"},
        "bail_amount": 100.0,
        "sentence_duration": 2,
        "sentence_unit": "Years",
        "defendant": {
            "national_id": "ID-00000-0020",
            "date_of_birth": "16/06/1990",
            "age": 34,
        },
    }
    return _make_message(fields, overrides)


def corrections_message(number: int, **overrides) -> str:
    fields = {
        "record_id": record_id(number),
        "linked_case_id": case_id(number),
        "defendant": {"national_id": "nid000000020"},
        "imprisonment_start_date": "01.07.2025",
        "release_date": "2025-12-01",
        "release_reason": "Early Parole",
    }
    return _make_message(fields, overrides)


def make_police_record(number: int, **overrides) -> dict:
    return {
        "crime_id": crime_id(number),
        "crime_type": "Theft",
        "crime_date": dt.date(2024, 2, 28),
        "country": "Norland",
        "city": "Ashby",
        "latitude": 50.5,
        "longitude": 8.25,
        "officer_id": "OFC-7",
        "victim_national_id": f"{number:09d}",
        "victim_date_of_birth": dt.date(2000, 2, 29),
        "victim_age": 23,
        "ingested_at": BASE_TIMESTAMP,
    } | overrides


def case(number: int, **overrides) -> dict:
    return {
        "case_id": case_id(number),
        "linked_crime_id": crime_id(number),
        "crime_type": "Fraud",
        "verdict": "Guilty - Custodial",
        "verdict_date": dt.date(2024, 6, 15),
        "judge_id": "JDG-7",
        "court_name": "Ashby Court",
        "defendant_national_id": "000000020",
        "ingested_at": BASE_TIMESTAMP,
    } | overrides


def make_corrections_record(number: int, **overrides) -> dict:
    return {
        "record_id": record_id(number),
        "linked_case_id": case_id(number),
        "defendant_national_id": "000000020",
        "defendant_full_name": "Sam Sample",
        "imprisonment_start_date": dt.date(2024, 7, 1),
        "release_date": dt.date(2024, 12, 1),
        "release_reason": "Early Parole",
        "ingested_at": BASE_TIMESTAMP,
    } | overrides


def make_incident(number: int, **overrides) -> dict:
    return {
        "crime_id": crime_id(number),
        "crime_type": "Theft",
        "country": "Norland",
        "city": "Ashby",
        "latitude": 50.5,
        "longitude": 8.25,
        "narrative": "A bicycle was taken from the station.",
        "crime_year": 2024,
        "crime_month": 3,
        "crime_day": 2,
    } | overrides
