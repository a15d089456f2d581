"""Entry points that run each report with default settings on a folder of stored record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.reports import (
    courts,
    dashboard,
    geography,
    headline,
    outcomes,
    pages,
    people,
    trends,
)
from casework.reports.selection import NO_FILTER, CaseFilter
from casework.sources.records import read_records
from casework.warehouse.queries import load_linked_cases

# Preset filters offered on the trend page before the user sets their own.
SAVED_SELECTIONS = {
    "all": NO_FILTER,
    "property": CaseFilter(
        years=(2024, 2025), crime_types=("Theft", "Burglary", "Robbery")
    ),
    "coast": CaseFilter(
        countries=("Isenwall", "Castrelle"), cities=("Port Averil", "L'Esquerel")
    ),
    "releases": CaseFilter(years=(2023, 2024), date_role="release_date"),
}

# Filters for which the KPIs of all pages are precomputed.
PAGE_SELECTIONS = {
    **{name: SAVED_SELECTIONS[name] for name in ("all", "property", "coast")},
    "crossed": CaseFilter(countries=("Norvane",), cities=("Port Averil",)),
}


def dashboard_filtered_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per month for each filter in `SAVED_SELECTIONS`."""
    return dashboard.filtered_trend(load_linked_cases(spark, folder), SAVED_SELECTIONS)


def dashboard_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered options for each dashboard filter."""
    return dashboard.filter_options(load_linked_cases(spark, folder))


def dashboard_star_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases, crime types, cities, courts and judges."""
    return dashboard.star_status(load_linked_cases(spark, folder))


def dashboard_overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for the overview page."""
    return dashboard.overview_kpis(load_linked_cases(spark, folder))


def dashboard_geography_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for the geography page."""
    return dashboard.geography_kpis(load_linked_cases(spark, folder))


def dashboard_judiciary_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for the judiciary page."""
    return dashboard.judiciary_kpis(load_linked_cases(spark, folder))


def dashboard_corrections_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for the corrections page."""
    return dashboard.corrections_kpis(load_linked_cases(spark, folder))


def dashboard_month_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily case counts across years for the first calendar month that has cases."""
    return dashboard.month_drilldown(load_linked_cases(spark, folder))


def city_type_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the top ten cities by their ten most frequent crime types."""
    return dashboard.city_type_grid(load_linked_cases(spark, folder))


def top_courts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per verdict year for the top ten courts by caseload."""
    return dashboard.top_courts_by_year(load_linked_cases(spark, folder))


def type_verdict_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares of convictions, acquittals and other verdicts per crime type."""
    return dashboard.type_verdict_matrix(load_linked_cases(spark, folder))


def type_release_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each release reason per crime type."""
    return dashboard.type_release_matrix(load_linked_cases(spark, folder))


def ages_by_type_and_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean victim and defendant age per crime type, in long format."""
    return dashboard.ages_by_type_and_role(load_linked_cases(spark, folder))


def cases_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per year, month and day of the crime date."""
    return trends.cases_by_period(load_linked_cases(spark, folder))


def cases_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases by the crime date's day of the week."""
    return trends.cases_by_weekday(load_linked_cases(spark, folder))


def crime_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the case count and share of the total per crime type."""
    return trends.crime_type_share(load_linked_cases(spark, folder))


def crime_type_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per crime type and year."""
    return trends.crime_type_by_year(load_linked_cases(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten cities by case count."""
    return geography.top_cities(load_linked_cases(spark, folder))


def city_crime_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per city and crime type."""
    return geography.city_crime_types(load_linked_cases(spark, folder))


def city_yearly_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per city and year, with the year-over-year change."""
    return geography.city_yearly_cases(load_linked_cases(spark, folder))


def city_yoy_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten year-over-year increases and top ten absolute changes among cities."""
    return geography.city_yoy_leaders(load_linked_cases(spark, folder))


def verdict_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the case count and share of the total per verdict."""
    return courts.verdict_share(load_linked_cases(spark, folder))


def type_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per crime type and verdict."""
    return courts.type_verdict_counts(load_linked_cases(spark, folder))


def sentence_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per sentence type."""
    return courts.sentence_type_counts(load_linked_cases(spark, folder))


def court_yearly_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases per court and verdict year."""
    return courts.court_yearly_workload(load_linked_cases(spark, folder))


def days_to_verdict_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean days from crime to verdict per crime type."""
    return courts.days_to_verdict_by_type(load_linked_cases(spark, folder))


def judge_court_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the caseload and mean days to verdict per judge and court."""
    return courts.judge_court_speed(load_linked_cases(spark, folder))


def verdict_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and 90th percentile of time to verdict per court."""
    return courts.verdict_delay_percentiles(load_linked_cases(spark, folder))


def bail_fine_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean bail and fine amounts per crime type."""
    return courts.bail_fine_by_type(load_linked_cases(spark, folder))


def ages_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean victim and defendant age per crime type, for cases with both ages non-null."""
    return people.ages_by_type(load_linked_cases(spark, folder))


def distinct_people_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct victim and defendant counts per country and year."""
    return people.distinct_people_estimate(load_linked_cases(spark, folder))


def crime_attrition_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count reported crimes that reach trial, conviction and prison, per crime type and year."""
    return outcomes.attrition_funnel(read_records(spark, folder))


def reoffending_after_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reconviction rate for new crimes committed within a year of release."""
    return outcomes.reoffending(read_records(spark, folder))
