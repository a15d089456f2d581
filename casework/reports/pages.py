"""The four dashboard pages, each defined by a KPI row and the tables backing its charts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.frames import union_all
from casework.operators.summaries import combine_single_rows
from casework.reports import courts, dashboard, geography, prisons, trends
from casework.reports.selection import DATE_ROLES, CaseFilter
from casework.session import concurrently
from casework.sources.storage import materialize
from casework.warehouse.cases import Cases, StoredCases, case_count

Panel = Callable[[Cases, CaseFilter], DataFrame]

# Case attributes needed to compute the KPIs of all pages.
_KPI_ATTRIBUTES = (
    *DATE_ROLES,
    "crime_type",
    "country",
    "city",
    "court_name",
    "verdict",
    "release_reason",
    "days_served",
)


@dataclass(frozen=True)
class Page:
    """A dashboard page with a KPI panel (`figures`) and chart panels keyed by name."""

    figures: Panel
    charts: Mapping[str, Panel]

    def tables(self, cases: Cases, selection: CaseFilter) -> dict[str, DataFrame]:
        """Return the page's KPI and chart tables for the given filter, keyed by name."""
        panels = {"figures": self.figures, **self.charts}
        return {name: panel(cases, selection) for name, panel in panels.items()}


def _make_filtered_panel(report: Callable[[Cases], DataFrame]) -> Panel:
    return lambda cases, selection: report(selection.of(cases))


def _select_by_release_year(cases: Cases, selection: CaseFilter) -> Cases:
    """Filter cases, applying the year filter to the release date instead of the crime date."""
    return replace(selection, date_role="release_date").of(cases)


def release_trend(cases: Cases, selection: CaseFilter) -> DataFrame:
    """Count releases per month in the selected years."""
    return prisons.release_trend(_select_by_release_year(cases, selection))


def released_cases(cases: Cases, selection: CaseFilter) -> DataFrame:
    """Count releases in the selected years."""
    return (
        _select_by_release_year(cases, selection)
        .weighted()
        .agg(case_count().alias("released_cases"))
    )


PAGES = {
    "overview": Page(
        dashboard.overview_kpis,
        {
            "cases_by_period": _make_filtered_panel(trends.cases_by_period),
            "monthly_trend": dashboard.monthly_trend,
            "month_drilldown": dashboard.month_drilldown,
            "cases_by_weekday": _make_filtered_panel(trends.cases_by_weekday),
            "crime_type_share": _make_filtered_panel(trends.crime_type_share),
        },
    ),
    "geography": Page(
        dashboard.geography_kpis,
        {
            "top_cities": _make_filtered_panel(geography.top_cities),
            "city_type_grid": dashboard.city_type_grid,
            "city_yoy_leaders": _make_filtered_panel(geography.city_yoy_leaders),
        },
    ),
    "judiciary": Page(
        dashboard.judiciary_kpis,
        {
            "verdict_share": _make_filtered_panel(courts.verdict_share),
            "sentence_type_counts": _make_filtered_panel(courts.sentence_type_counts),
            "type_verdict_matrix": dashboard.type_verdict_matrix,
            "days_to_verdict_by_type": _make_filtered_panel(
                courts.days_to_verdict_by_type
            ),
            "time_served_by_type": _make_filtered_panel(prisons.time_served_by_type),
            "top_courts_by_year": dashboard.top_courts_by_year,
        },
    ),
    "corrections": Page(
        dashboard.corrections_kpis,
        {
            "imprisonment_rate_by_type": _make_filtered_panel(
                prisons.imprisonment_rate_by_type
            ),
            "release_reason_counts": _make_filtered_panel(
                prisons.release_reason_counts
            ),
            "type_release_matrix": dashboard.type_release_matrix,
            "release_trend": release_trend,
            "ages_by_type_and_role": dashboard.ages_by_type_and_role,
        },
    ),
}


def compute_all_kpis(cases: Cases, selections: Mapping[str, CaseFilter]) -> DataFrame:
    """Return one row of all pages' KPIs per named filter, joining the cases only once."""
    joined_cases = StoredCases(materialize(cases.rows(*_KPI_ATTRIBUTES)), cases)
    spark = joined_cases.table.sparkSession
    panels = [*(page.figures for page in PAGES.values()), released_cases]

    def compute_kpi_row(name: str) -> DataFrame:
        kpi_dfs = concurrently(
            spark, lambda panel: panel(joined_cases, selections[name]), panels
        )
        return combine_single_rows(*kpi_dfs).select(F.lit(name).alias("selection"), "*")

    return union_all(concurrently(spark, compute_kpi_row, selections))
