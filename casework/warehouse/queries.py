"""Queries that build warehouse tables and audits from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.sources.records import COURT_RECORDS, POLICE_RECORDS, read_records
from casework.sources.storage import create_scratch_folder
from casework.warehouse import audits, dimensions, layout, people, spine


def load_linked_cases(spark: SparkSession, folder: str) -> spine.LinkedCases:
    """Load the source records as linked cases."""
    return spine.LinkedCases(read_records(spark, folder))


def case_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Build one denormalized row per case, taking each field from its authoritative source."""
    return spine.build_case_spine(read_records(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, with calendar attributes for every date a case references."""
    dates = load_linked_cases(spark, folder).weighted(
        *dimensions.get_source_attributes(layout.DATE)
    )
    entries = dimensions.assign_surrogate_keys(dates, [layout.DATE])
    return dimensions.build_numbered_dimension(entries, layout.DATE)


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """Build the city dimension, with one row per distinct (city, country) in the cases."""
    entries = dimensions.assign_surrogate_keys(
        load_linked_cases(spark, folder).cities(), [layout.CITY]
    )
    return dimensions.build_numbered_dimension(entries, layout.CITY)


def dim_value_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the five single-attribute lookup dimensions."""
    values = load_linked_cases(spark, folder).weighted(
        *dimensions.get_source_attributes(*layout.VALUE_LISTS)
    )
    entries = dimensions.assign_surrogate_keys(values, layout.VALUE_LISTS)
    return entries.select("dimension", "value", "value_key")


def dim_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Build the geolocation dimension from the distinct case coordinates."""
    return dimensions.build_hashed_dimension(
        read_records(spark, folder), layout.GEOLOCATION
    )


def dim_officer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the officer dimension, with one resolved record per officer."""
    police = POLICE_RECORDS.read(spark, folder)
    return dimensions.add_surrogate_key(people.resolve_officers(police), layout.OFFICER)


def dim_judge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the judge dimension, with one resolved record per judge."""
    court = COURT_RECORDS.read(spark, folder)
    return dimensions.add_surrogate_key(people.resolve_judges(court), layout.JUDGE)


def dim_victim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the victim dimension, correcting each victim's age from the date of birth."""
    return dimensions.build_hashed_dimension(read_records(spark, folder), layout.VICTIM)


def dim_defendant(spark: SparkSession, folder: str) -> DataFrame:
    """Build the defendant dimension, resolved across court and corrections records."""
    return dimensions.build_hashed_dimension(
        read_records(spark, folder), layout.DEFENDANT
    )


def record_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source records with broken references."""
    return audits.broken_links(read_records(spark, folder))


def spine_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crimes that fan out to multiple fact rows."""
    return audits.spine_fanout(read_records(spark, folder))


def person_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national ids shared by different people."""
    records = read_records(spark, folder)
    return audits.find_shared_national_ids(records.police, records.court)
