"""National ID and age expressions used to match people across source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.text import is_full_match

# National ID formats used by the source systems. 9 is any digit; letters are case-insensitive.
NATIONAL_ID_FORMS = (
    "999999999",
    "ID-99999-9999",
    "999-999-999",
    "9999 99999",
    "NID999999999",
)


def canonical_national_id(raw_id: Column | str) -> Column:
    """Normalise an ID to its nine digits; null if it matches none of `NATIONAL_ID_FORMS`."""
    pattern = "|".join(fmt.replace("9", "[0-9]") for fmt in NATIONAL_ID_FORMS)
    return F.when(
        is_full_match(F.trim(raw_id), f"(?i){pattern}"),
        F.regexp_replace(raw_id, "[^0-9]", ""),
    )


def completed_years(birth_date: Column | str, on: Column | str) -> Column:
    """Return the age on a given date. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(date: Column | str) -> Column:
        return (
            F.year(date).cast("long") * 10_000
            + F.month(date) * 100
            + F.dayofmonth(date)
        )

    return F.floor((to_yyyymmdd(on) - to_yyyymmdd(birth_date)) / 10_000).cast("int")


def is_non_null_mismatch(left: Column, right: Column) -> Column:
    """Check whether both values are non-null and differ. The result is never null."""
    return F.coalesce(left != right, F.lit(False))
