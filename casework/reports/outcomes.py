"""Crime attrition and reoffending reports, computed from the stored source records.

These reports also cover crimes that are never loaded into the warehouse. Records are deduplicated
to the latest version per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.numbers import percent
from casework.operators.resolve import last_row_per_key
from casework.operators.skew import lookup_join, salted_join
from casework.reports.courts import GUILTY, verdict_group
from casework.sources.records import Records
from casework.sources.storage import materialize

FOLLOW_UP_DAYS = 365
STAGES = ("tried", "convicted", "imprisoned")


def attrition_funnel(records: Records) -> DataFrame:
    """Count the reported crimes that reach trial, conviction and prison, per crime type and year.

    Cases are aggregated to the highest stage per crime before being joined to the crimes, so every
    join has unique keys on both sides.
    """
    imprisoned_cases = (
        _get_latest_records(
            records.corrections,
            "record_id",
            "linked_case_id",
            "imprisonment_start_date",
        )
        .where(F.isnotnull("imprisonment_start_date"))
        .select(F.col("linked_case_id").alias("case_id"), F.lit(True).alias("has_stay"))
        .distinct()
    )
    stage = (
        F.when(verdict_group() != GUILTY, 1).when(F.isnull("has_stay"), 2).otherwise(3)
    )
    max_stage_per_crime = (
        _get_latest_records(records.court, "case_id", "linked_crime_id", "verdict")
        .join(imprisoned_cases, "case_id", "left")
        .groupBy(F.col("linked_crime_id").alias("crime_id"))
        .agg(F.max(stage).alias("stage"))
    )
    stage_counts = [
        F.count_if(F.col("stage") >= stage_number).alias(f"{name}_crimes")
        for stage_number, name in enumerate(STAGES, start=1)
    ]
    stage_shares = {
        f"{name}_pct": percent(f"{name}_crimes", "reported_crimes") for name in STAGES
    }
    return (
        _get_latest_records(records.police, "crime_id", "crime_type", "crime_date")
        .join(max_stage_per_crime, "crime_id", "left")
        .groupBy("crime_type", F.year("crime_date").alias("year"))
        .agg(F.count("*").alias("reported_crimes"), *stage_counts)
        .withColumns(stage_shares)
    )


def reoffending(records: Records, follow_up_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Compute the reoffending rate per release year and reason.

    A reoffence is a new crime, committed within the follow-up window, that leads to a conviction.
    Only releases whose window ends on or before the latest known crime date are included.

    Dates are binned into periods of `follow_up_days`, and each release joins to a single array of
    the defendant's offence dates in the same period and the next. This avoids join fan-out when a
    placeholder ID has millions of rows.
    """
    crimes = materialize(_get_latest_records(records.police, "crime_id", "crime_date"))
    max_crime_date = crimes.agg(F.max("crime_date")).scalar()
    defendant_col = "defendant_national_id"
    release_cols = (
        defendant_col,
        "linked_case_id",
        "imprisonment_start_date",
        "release_date",
        "release_reason",
    )
    releases = (
        _get_latest_records(records.corrections, "record_id", *release_cols)
        .where(
            F.isnotnull(defendant_col)
            & (F.col("release_date") >= F.col("imprisonment_start_date"))
        )
        .where(F.datediff(max_crime_date, "release_date") >= follow_up_days)
        .withColumn(
            "spell",
            _defendant_period_key(_period_index("release_date", follow_up_days)),
        )
    )
    period = _period_index("crime_date", follow_up_days)
    offences = (
        _get_offence_days(records, crimes)
        .withColumn(
            "spell",
            F.explode(
                F.array(
                    _defendant_period_key(period), _defendant_period_key(period - 1)
                )
            ),
        )
        .groupBy("spell")
        .agg(F.collect_list(F.struct("crime_date", "only_case")).alias("offences"))
    )

    def days_to_reoffence(offence: Column) -> Column:
        days = F.datediff(offence["crime_date"], "release_date")
        is_different_case = ~offence["only_case"].eqNullSafe(F.col("linked_case_id"))
        return F.when(days.between(1, follow_up_days) & is_different_case, days)

    return (
        lookup_join(materialize(releases), offences, "spell")
        .withColumn("days", F.array_min(F.transform("offences", days_to_reoffence)))
        .groupBy(F.year("release_date").alias("release_year"), "release_reason")
        .agg(
            F.count("*").alias("releases"),
            F.count("days").alias("reoffended"),
            percent(F.count("days"), F.count("*")).alias("reoffended_pct"),
            F.avg("days").alias("avg_days_to_reoffence"),
        )
    )


def _get_offence_days(records: Records, crimes: DataFrame) -> DataFrame:
    """Return one row per defendant and crime date for crimes that led to a conviction.

    `only_case` holds the case ID if the group has exactly one case, and is null otherwise.
    """
    defendant_col = "defendant_national_id"
    convictions = (
        _get_latest_records(
            records.court, "case_id", "linked_crime_id", "verdict", defendant_col
        )
        .where((verdict_group() == GUILTY) & F.isnotnull(defendant_col))
        .withColumnRenamed("linked_crime_id", "crime_id")
    )
    return (
        salted_join(
            convictions,
            crimes.dropna(),
            "crime_id",
            hot_left=records.hot.crimes_in_court,
        )
        .groupBy(defendant_col, "crime_date")
        .agg(F.when(F.count("*") == 1, F.min("case_id")).alias("only_case"))
    )


def _get_latest_records(df: DataFrame, key: str, *columns: str) -> DataFrame:
    versions = df.select(key, "ingested_at", *columns)
    return last_row_per_key(versions, key, ["ingested_at"]).drop("ingested_at")


def _period_index(date_col: str, period_days: int) -> Column:
    return F.floor(F.unix_date(date_col) / period_days)


def _defendant_period_key(period: Column) -> Column:
    return F.concat_ws(" ", period, "defendant_national_id")
