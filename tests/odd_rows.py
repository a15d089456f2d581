"""Synthetic edge-case rows for every table, including some that are deliberately malformed."""

import datetime as dt
from math import inf, nan

from tests.made_up import (
    LATER_TIMESTAMP,
    BASE_TIMESTAMP,
    case,
    case_id,
    corrections_message,
    court_message,
    make_police_record,
    crime_id,
    make_incident,
    make_batch_lines,
    police_message,
    record_id,
    make_corrections_record,
)

SPECIAL_CHARS_TEXT = ' Sankt "Ö", \\ up\non 😀 '

MALFORMED_PAYLOADS = [
    None,
    "",
    "   ",
    "relay timeout",
    "17",
    "null",
    '"text"',
    f"[{police_message(90)}]",
    police_message(91)[:-9],
    police_message(92) + " trailing",
    police_message(93) + police_message(94),
    police_message(95) + "," + police_message(96),
    police_message(97) + "]",
    "{'crime_id': 'single quotes'}",
]

POLICE_PAYLOADS = [
    "{}",
    police_message(101, victim={"age": 30}),
    police_message(101),
    police_message(101),
    police_message(101, crime_type="Fraud"),
    police_message(1),
    police_message(
        102, crime_id=f"  {crime_id(102)} ", location={"city": " ", "country": None}
    ),
    police_message(
        103, location={"latitude": "north"}, victim={"age": "old"}, narrative=7
    ),
    police_message(
        104, location=None, _ingested_at="2026-01-05T00:30:00.25+02:00", extra=[1]
    ),
    police_message(105, _ingested_at="yesterday", narrative=SPECIAL_CHARS_TEXT),
    police_message(106, crime_date="2025-02-29T10:00:00"),
    police_message(107, crime_date=" 2025-03-01T10:00:00", crime_type="theft"),
    police_message(108, crime_id=crime_id(108) + "\n"),
    police_message(113, _ingested_at="2026-01-05T10:00Z"),
    police_message(114, _ingested_at="2026-01-05T00:00:00,5+01:00"),
]

COURT_PAYLOADS = [
    "{}",
    court_message(101, linked_crime_id=crime_id(999)),
    court_message(101, verdict_date=" 15-JUN-2025 "),
    court_message(101, verdict="Mistrial", _ingested_at=LATER_TIMESTAMP.isoformat()),
    court_message(1, verdict="Not Guilty"),
    court_message(2, verdict="Not Guilty", _ingested_at="2027-01-01T00:00:00Z"),
    court_message(102, sentence_duration=2**31 - 1, _ingested_at=None),
    court_message(106),
    court_message(
        109, linked_crime_id=crime_id(2), sentence_unit="weeks", bail_amount="none"
    ),
    court_message(110, bail_amount=-1, fine_amount=-0.5, case_status="closed"),
]

CORRECTIONS_PAYLOADS = [
    "{}",
    corrections_message(101, defendant={"national_id": "000000021"}),
    corrections_message(101, release_date=""),
    corrections_message(101),
    corrections_message(1),
    corrections_message(111, linked_case_id=case_id(2), release_reason="Amnesty"),
    corrections_message(112, linked_case_id=case_id(3)),
    corrections_message(106),
    corrections_message(102, release_date="30.06.2025"),
    corrections_message(102, release_date="31.06.2025"),
]

EDGE_CASE_ROWS = {
    "police_feed": make_batch_lines(50, MALFORMED_PAYLOADS + POLICE_PAYLOADS),
    "court_feed": make_batch_lines(49, MALFORMED_PAYLOADS + COURT_PAYLOADS),
    "corrections_feed": make_batch_lines(51, MALFORMED_PAYLOADS + CORRECTIONS_PAYLOADS),
    "police_records": [
        *[make_police_record(1)] * 12,
        make_police_record(
            1,
            ingested_at=LATER_TIMESTAMP,
            city="Brill",
            officer_name="Pat Test",
            crime_type=None,
        ),
        make_police_record(
            2, city=SPECIAL_CHARS_TEXT, latitude=-0.0, longitude=0.0, victim_age=24
        ),
        {"crime_id": crime_id(3), "ingested_at": BASE_TIMESTAMP},
        make_police_record(4, country=None, latitude=nan, victim_full_name=""),
        make_police_record(
            5, city="", latitude=0.0, longitude=-0.0, crime_date=dt.date(2019, 3, 1)
        ),
        make_police_record(
            6,
            city=None,
            latitude=inf,
            victim_national_id="000000001",
            victim_full_name="Kim",
        ),
        make_police_record(
            7,
            country="Southmark",
            victim_national_id="000000001",
            victim_full_name="Lee",
        ),
        make_police_record(8, city="Never Tried"),
    ],
    "court_records": [
        *[case(1)] * 11,
        *[case(number, linked_crime_id=crime_id(1)) for number in range(20, 32)],
        case(2, verdict=" Not Guilty ", bail_amount=nan, fine_amount=inf),
        case(
            2,
            ingested_at=LATER_TIMESTAMP,
            linked_crime_id=crime_id(4),
            defendant_national_id="000000021",
        ),
        {
            "case_id": case_id(3),
            "linked_crime_id": crime_id(3),
            "ingested_at": BASE_TIMESTAMP,
        },
        case(
            5, verdict="Guiltyish", verdict_date=dt.date(2018, 1, 1), bail_amount=-5.0
        ),
        case(6, court_name=SPECIAL_CHARS_TEXT, judge_id=None, bail_amount=0.0),
        case(7, verdict_date=None, sentence_duration=3, sentence_unit=" YEAR "),
        case(9),
    ],
    "corrections_records": [
        *[make_corrections_record(1)] * 13,
        make_corrections_record(40, linked_case_id=case_id(1), release_date=None),
        make_corrections_record(
            2, release_date=dt.date(2024, 6, 30), release_reason="Amnesty"
        ),
        {
            "record_id": record_id(3),
            "linked_case_id": case_id(3),
            "ingested_at": BASE_TIMESTAMP,
        },
        make_corrections_record(
            5, imprisonment_start_date=None, defendant_national_id="000000099"
        ),
        make_corrections_record(
            7, release_date=dt.date(2024, 7, 1), release_reason=None
        ),
        make_corrections_record(41),
    ],
    "police_extract": [
        *[make_incident(1, latitude=nan)] * 2,
        *[make_incident(2)] * 3,
        make_incident(2, officer_name="Pat Test"),
        make_incident(2, city=" Ashby "),
        {"crime_id": "N/A"},
        make_incident(
            3, longitude=-inf, narrative=" unknown ", victim_nationality="NA"
        ),
        make_incident(
            4, crime_month=2, crime_day=30, narrative="Café's BICYCLE,bicycle x 42nd"
        ),
        make_incident(5, crime_month=13, latitude=0.0, longitude=0.0, country="null"),
        make_incident(6, narrative="the " * 20_000 + "station"),
    ],
    "stop_words": [],
}
