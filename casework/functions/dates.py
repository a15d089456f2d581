"""Strict date and timestamp parsing, and calendar attributes, for any session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.text import is_full_match

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}
_LOCAL_TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE_PATTERN = "(Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_INSTANT_PATTERN = _LOCAL_TIME_PATTERN + r"(\.[0-9]+)?" + _ZONE_PATTERN
# ISO 8601 also allows a decimal comma and omitting the separators, seconds or minutes.
_FALLBACK_INSTANT_PATTERN = (
    "(?!0000)([0-9]{4})-?([0-9]{2})-?([0-9]{2})"
    "T([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?" + _ZONE_PATTERN
)
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column | str, *formats: str) -> Column:
    """Parse a valid date that exactly matches one of `formats`; otherwise return null.

    A regex match selects the format, so each row is parsed at most once and mixed-format feeds
    avoid the cost of failed parse attempts.
    """
    return F.coalesce(
        *[
            F.when(is_full_match(text, _format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def _format_to_regex(date_format: str) -> str:
    return re.sub(
        "[yMd]+", lambda match: _FIELD_PATTERNS[match.group()], re.escape(date_format)
    )


def parse_utc_time(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss string as a UTC timestamp; null if invalid."""
    utc_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(is_full_match(text, _LOCAL_TIME_PATTERN), utc_timestamp)


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset; otherwise return null."""
    trimmed = F.trim(text)
    with_separators = F.regexp_replace(
        trimmed, _FALLBACK_INSTANT_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    normalised = F.regexp_replace(with_separators, r":(?=[:.])", ":00")
    fast_path = F.when(is_full_match(trimmed, _INSTANT_PATTERN), trimmed)
    return fast_path.when(
        is_full_match(trimmed, _FALLBACK_INSTANT_PATTERN), normalised
    ).try_cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def date_from_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a date from year, month and day; null if the date is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def month_name(date: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date, "MMMM")


def day_name(date: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return F.date_format(date, "EEEE")


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday; false for null."""
    return F.coalesce(F.weekday(date) >= 5, F.lit(False))


def duration_in_months(duration: Column | str, unit: Column | str) -> Column:
    """Convert a duration in years or months to months; null for any other unit."""
    trimmed_unit = F.trim(unit)
    factor = F.when(is_full_match(trimmed_unit, "(?i)years?"), 12).when(
        is_full_match(trimmed_unit, "(?i)months?"), 1
    )
    return F.try_multiply(duration, factor)
