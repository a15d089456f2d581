"""Arithmetic that tolerates nulls, NaN, infinities and zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Check that the number is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def finite_or_zero(number: Column) -> Column:
    """Cast a number or boolean to double, replacing null, NaN and infinities with 0."""
    value = number.cast("double")
    return F.when(is_finite(value), value).otherwise(0.0)


def non_negative_or_null(number: Column) -> Column:
    """Return the number if it is finite and non-negative, otherwise null."""
    return F.when(is_finite(number) & (number >= 0), number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning 0 for null inputs or a zero denominator."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(
    numerator: Column | str, denominator: Column | str, scale: int | None = None
) -> Column:
    """Compute a percentage; null if `denominator` is 0. With `scale`, ties round away from zero.

    Multiplying first leaves only one inexact operation, so a tie such as 1.005 rounds correctly.
    """
    percentage = F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)
    return percentage if scale is None else F.round(percentage, scale)
