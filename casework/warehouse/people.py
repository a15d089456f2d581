"""Entity resolution: one record per officer, judge, victim and defendant.

Conflicts are resolved in favor of the earliest source timestamp, so the result does not depend on
row order or duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.identity import completed_years, is_non_null_mismatch
from casework.operators.resolve import first_non_null, first_row_per_key
from casework.operators.skew import salted_semi_join, salted_join
from casework.sources.records import Records

_POLICE_ORDER = ("ingested_at", "crime_id")
_COURT_ORDER = ("ingested_at", "case_id")
_CORRECTIONS_ORDER = ("ingested_at", "record_id")


def resolve_officers(police: DataFrame) -> DataFrame:
    """Return each officer's first non-null name and badge, whether or not a crime reached court."""
    return (
        police.where(F.col("officer_id").isNotNull())
        .groupBy("officer_id")
        .agg(
            first_non_null("officer_name", _POLICE_ORDER).alias("officer_name"),
            first_non_null("badge_number", _POLICE_ORDER).alias("badge_number"),
        )
    )


def resolve_judges(court: DataFrame) -> DataFrame:
    """Return each judge's first non-null name, gender and years of experience."""
    return (
        court.where(F.col("judge_id").isNotNull())
        .groupBy("judge_id")
        .agg(
            first_non_null("judge_name", _COURT_ORDER).alias("judge_name"),
            first_non_null("judge_gender", _COURT_ORDER).alias("judge_gender"),
            first_non_null("judge_experience", _COURT_ORDER).alias(
                "judge_years_of_experience"
            ),
        )
    )


def get_prosecuted_crimes(records: Records, *columns: str) -> DataFrame:
    """Return `crime_id` and the given columns for police rows referenced by a court row."""
    return salted_semi_join(
        records.police.select("crime_id", *columns),
        "crime_id",
        records.court,
        "linked_crime_id",
        hot=records.hot.crimes_in_police,
    )


def resolve_victims(records: Records) -> DataFrame:
    """Return one row per victim of a prosecuted crime, with all fields from the earliest report.

    Age at the crime date is computed from the date of birth, falling back to the reported age.
    """
    reports = get_prosecuted_crimes(
        records,
        "ingested_at",
        "crime_date",
        "victim_national_id",
        "victim_full_name",
        "victim_date_of_birth",
        "victim_age",
        "victim_gender",
        "victim_nationality",
    ).where(F.col("victim_national_id").isNotNull())
    computed_age = completed_years("victim_date_of_birth", "crime_date")
    return first_row_per_key(reports, "victim_national_id", _POLICE_ORDER).select(
        "victim_national_id",
        "victim_full_name",
        "victim_date_of_birth",
        F.coalesce(computed_age, "victim_age").alias("victim_age"),
        "victim_gender",
        "victim_nationality",
        is_non_null_mismatch(computed_age, F.col("victim_age")).alias(
            "victim_is_age_corrected_flag"
        ),
    )


def resolve_defendants(records: Records, age_on: str = "crime_date") -> DataFrame:
    """Return one row per defendant of a known crime, imputing missing names from corrections.

    Age is computed as of the defendant's earliest `age_on` date, either "crime_date" or
    "verdict_date". Courts report the age at the verdict, so with the default the corrected flag
    is also set for defendants who had a birthday between the crime and the verdict.
    """
    crime_dates = records.police.groupBy(
        F.col("crime_id").alias("linked_crime_id")
    ).agg(F.min("crime_date").alias("crime_date"))
    court = records.court.where(F.col("defendant_national_id").isNotNull()).select(
        *_COURT_ORDER,
        "linked_crime_id",
        "verdict_date",
        "defendant_national_id",
        "defendant_name",
        "defendant_date_of_birth",
        "defendant_age",
    )
    hot_crime_keys = records.hot.crimes_in_court
    court_defendants = (
        salted_join(court, crime_dates, "linked_crime_id", hot_left=hot_crime_keys)
        .groupBy("defendant_national_id")
        .agg(
            first_non_null("defendant_name", _COURT_ORDER).alias("name_in_court"),
            first_non_null("defendant_date_of_birth", _COURT_ORDER).alias(
                "date_of_birth"
            ),
            first_non_null("defendant_age", _COURT_ORDER).alias("reported_age"),
            F.min(age_on).alias("age_date"),
        )
    )
    prison_defendants = records.corrections.groupBy("defendant_national_id").agg(
        first_non_null("record_id", _CORRECTIONS_ORDER).alias("record_id"),
        first_non_null("defendant_full_name", _CORRECTIONS_ORDER).alias(
            "name_in_prison"
        ),
    )
    computed_age = completed_years("date_of_birth", "age_date")
    is_name_imputed = (
        F.col("name_in_court").isNull() & F.col("name_in_prison").isNotNull()
    )
    return court_defendants.join(
        prison_defendants, "defendant_national_id", "left"
    ).select(
        "defendant_national_id",
        "record_id",
        F.coalesce("name_in_court", "name_in_prison").alias("defendant_full_name"),
        F.coalesce(computed_age, "reported_age").alias("defendant_age"),
        is_name_imputed.alias("is_cross_imputed_flag"),
        is_non_null_mismatch(computed_age, F.col("reported_age")).alias(
            "defendant_is_age_corrected_flag"
        ),
    )
