"""Tests for column functions on hand-written values. IDs and malformed JSON are synthetic."""

import datetime as dt
import json
import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from casework.functions import dates, identity, json_text, numbers, text
from casework.sources.tables import create_small_df


@pytest.fixture
def check(spark):
    """Assert that a function of the columns in `schema` maps each input to its expected value."""

    def assert_outputs(function, schema, expected):
        inputs = [value if isinstance(value, tuple) else (value,) for value in expected]
        df = create_small_df(spark, inputs, schema)
        results = [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_national_ids_are_normalized_to_nine_digits(check):
    valid = [
        "000000010",
        "ID-00000-0010",
        "000-000-010",
        "0000 00010",
        " nid000000010 ",
    ]
    invalid = [
        "00000010",
        "0000000100",
        "\t000000010",
        "000000010\n",
        "٠٠٠٠٠٠٠١٠",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, "000000010") | dict.fromkeys(invalid)
    check(identity.canonical_national_id, "raw string", expected)


def test_age_counts_completed_years(check):
    birth_date = dt.date(1990, 6, 16)
    leap_birth_date = dt.date(2000, 2, 29)
    expected = {
        (birth_date, dt.date(2020, 6, 15)): 29,
        (birth_date, dt.date(2020, 6, 16)): 30,
        (birth_date, dt.date(1990, 6, 15)): -1,
        (leap_birth_date, dt.date(2023, 2, 28)): 22,
        (leap_birth_date, dt.date(2023, 3, 1)): 23,
        (leap_birth_date, dt.date(2024, 2, 29)): 24,
        (None, birth_date): None,
    }
    check(identity.completed_years, "birth date, on date", expected)


def test_parse_date_requires_valid_date_and_exact_format(check):
    valid = ["03/04/2025", "04-Mar-2025", "04-MAR-2025"]
    invalid = [
        "3/4/2025",
        "02/29/2025",
        "04-March-2025",
        "2025-03-04",
        "03/04/2025 x",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, dt.date(2025, 3, 4)) | dict.fromkeys(invalid)
    check(
        lambda raw: dates.parse_date(raw, "MM/dd/yyyy", "dd-MMM-yyyy"),
        "raw string",
        expected,
    )


def test_naive_timestamps_are_parsed_as_utc(check):
    invalid = [
        "1970-01-01 00:01:00",
        "1970-01-01T24:00:00",
        "1970-01-01T00:01:00Z",
        None,
    ]
    expected = {"1970-01-01T00:01:00": 60} | dict.fromkeys(invalid)
    check(lambda raw: F.unix_seconds(dates.parse_utc_time(raw)), "raw string", expected)


def test_timestamps_are_converted_to_utc_dates(check):
    expected = {
        "2026-01-05T00:30:00+02:00": dt.date(2026, 1, 4),
        "2026-01-05T23:59:59.999999Z": dt.date(2026, 1, 5),
        "1969-12-31T23:59:59.5Z": dt.date(1969, 12, 31),
        "2026-01-05T10:00:00": None,
        "now": None,
    }
    check(lambda raw: dates.utc_date(dates.parse_instant(raw)), "raw string", expected)


def test_parse_instant_accepts_short_and_comma_iso_8601_formats(check):
    base_millis = int(dt.datetime(2026, 1, 5, 10, tzinfo=dt.UTC).timestamp() * 1_000)
    expected = {
        "2026-01-05T10:00Z": base_millis,
        "2026-01-05T12+02": base_millis,
        "20260105T093000-0030": base_millis,
        "2026-01-05T11:00:00,5+01:00": base_millis + 500,
        "2026-01-05T10:61Z": None,
        "2026-01-05T10:00": None,
    }
    check(lambda raw: F.unix_millis(dates.parse_instant(raw)), "raw string", expected)


def test_invalid_date_parts_return_null(check):
    invalid = [(2023, 2, 29), (2024, 13, 1), (2024, 1, 0), (None, 1, 1)]
    expected = {(2024, 2, 29): dt.date(2024, 2, 29)} | dict.fromkeys(invalid)
    check(dates.date_from_parts, "year int, month int, day int", expected)


def test_durations_in_months(check):
    invalid = [(2, "weeks"), (2, None), (None, "years"), (2**31 - 1, "years")]
    expected = {(2, " Years"): 24, (1, "year"): 12, (5, "MONTHS"): 5} | dict.fromkeys(
        invalid
    )
    check(dates.duration_in_months, "duration int, unit string", expected)


def test_is_json_object_requires_exactly_one_valid_object(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": "}]"}]}\n',
        '{"_end": {"a": 1}}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        '{},{"_end":"1"}]',
        "{} x",
        '{"a": 1',
        '{"a": 1,}',
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": "\\x"}', '{"a": "\n"}', "1", "", None]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(json_text.is_json_object, "raw string", expected)


def test_is_json_object_matches_strict_parser_on_fuzzed_input(check):
    rng = random.Random(4)
    valid_json = '{"a": [1.5e3, {"b": "x\\"]"}, null], "c": {"d": true}, "e": "é"}'

    def mutate_json():
        start = rng.randrange(len(valid_json) + 1)
        replacement = "".join(rng.choices('{}[]",:\\ \t\n0-.e', k=rng.randrange(3)))
        return (
            valid_json[:start]
            + replacement
            + valid_json[start + rng.choice([0, 1, 2, 99]) :]
        )

    def is_object(raw):
        try:
            return isinstance(json.loads(raw), dict)
        except ValueError:
            return False

    payloads = [mutate_json() for _ in range(5_000)]
    check(
        json_text.is_json_object,
        "raw string",
        {raw: is_object(raw) for raw in payloads},
    )


def test_type_mismatch_does_not_affect_other_fields(check):
    expected = {
        '{"inner": {"n": "seven", "t": "kept"}, "t": 7}': ((None, "kept"), "7"),
        '{"t": true, "unknown": 1, "inner": {"n": 1.5}}': ((None, None), "true"),
        '{"inner": [1], "t": "kept"}': (None, "kept"),
        '{"t": "cut': None,
    }
    schema = "inner struct<n:int, t:string>, t string"
    check(lambda raw: json_text.parse_json_object(raw, schema), "raw string", expected)


def test_null_and_non_finite_numbers_become_zero(check):
    expected = {-2.5: -2.5} | dict.fromkeys([None, nan, inf, -inf], 0.0)
    check(numbers.finite_or_zero, "number double", expected)


def test_percentages_round_half_away_from_zero(check):
    expected = {(201, 20_000): 1.01, (-201, 20_000): -1.01, (1, 3): 33.33, (1, 0): None}
    check(
        lambda part, total: numbers.percent(part, total, 2),
        "part long, whole long",
        expected,
    )


def test_missing_value_placeholders_become_null(check):
    expected = {" NA ": "NA", "UNKNOWN": "UNKNOWN"} | dict.fromkeys(
        [" N/A ", "  ", "na", None]
    )
    check(text.null_if_missing, "raw string", expected)


def test_terms_extracts_ascii_letter_tokens(check):
    check(
        text.terms,
        "raw string",
        {"A café's DOOR-lock, 2nd": ["caf", "door", "lock", "nd"]},
    )
    check(text.terms, "raw string", {None: []})


def test_decimal_in_string_field_is_preserved_verbatim(check):
    expected = {
        '{"note": 1.10, "size": 1.10}': "1.10 1.1",
        '{"note" : -1e3}': "-1e3",
        '{"note": 0.1234567890123456789012}': "0.1234567890123456789012",
        r'{"note": "\"note\": 1.10"}': '"note": 1.10',
        '{"note": ": 1.10"}': ": 1.10",
    }

    def concat_parsed_fields(raw):
        message = json_text.parse_json_object(raw, "note string, size double")
        return F.concat_ws(" ", message["note"], message["size"])

    check(concat_parsed_fields, "raw string", expected)
