"""Text cleaning and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for missing values in manually maintained exports.
NULL_PLACEHOLDERS = ("", "null", "NULL", "na", "N/A", "n/a", "unknown", "Unknown")

UNKNOWN = "Unknown"


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def null_if_missing(text: Column | str) -> Column:
    """Trim the text, returning null if the result is in `NULL_PLACEHOLDERS`."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin(*NULL_PLACEHOLDERS), trimmed)


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def is_one_of(text: Column | str, values: tuple[str, ...]) -> Column:
    """Check whether the text exactly matches one of `values`; false for null."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & column.isin(*values)


def terms(text: Column | str) -> Column:
    """Lowercase and tokenise the text into terms of two or more letters a-z; empty for null."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit("[a-z]{2,}"), 0)
