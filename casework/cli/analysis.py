"""CLI commands for case reports and incident analysis."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from casework.cli.options import PATH_OPTIONS, add_command, write_or_show
from casework.incidents import hotspots, job, narratives, regions
from casework.incidents.extract import TYPE_OVERRIDES, import_extract, read_extract
from casework.reports import (
    courts,
    dashboard,
    geography,
    outcomes,
    people,
    prisons,
    trends,
)
from casework.reports.headline import build_headline_report
from casework.reports.pages import PAGES
from casework.reports.selection import DATE_ROLES, NO_FILTER, CaseFilter
from casework.serving.load import served_cases
from casework.sources.records import read_records
from casework.sources.tables import read_parquet
from casework.warehouse.cases import Cases
from casework.warehouse.spine import LinkedCases
from casework.warehouse.star import StarCases

# Reports that take only the cases. Unfiltered, they cover all cases, including incomplete ones.
REPORTS = {
    "cases-by-period": trends.cases_by_period,
    "cases-by-weekday": trends.cases_by_weekday,
    "crime-type-share": trends.crime_type_share,
    "crime-type-by-year": trends.crime_type_by_year,
    "top-cities": geography.top_cities,
    "city-crime-types": geography.city_crime_types,
    "city-yearly-cases": geography.city_yearly_cases,
    "city-yoy-leaders": geography.city_yoy_leaders,
    "verdict-share": courts.verdict_share,
    "type-verdict-counts": courts.type_verdict_counts,
    "sentence-type-counts": courts.sentence_type_counts,
    "court-yearly-workload": courts.court_yearly_workload,
    "days-to-verdict-by-type": courts.days_to_verdict_by_type,
    "judge-court-speed": courts.judge_court_speed,
    "verdict-delay-percentiles": courts.verdict_delay_percentiles,
    "bail-fine-by-type": courts.bail_fine_by_type,
    "imprisonment-rate-by-type": prisons.imprisonment_rate_by_type,
    "time-served-by-type": prisons.time_served_by_type,
    "sentence-length-by-type": prisons.sentence_length_by_type,
    "prison-population": prisons.prison_population,
    "release-reason-counts": prisons.release_reason_counts,
    "release-trend": prisons.release_trend,
    "ages-by-type": people.ages_by_type,
    "distinct-people-estimate": people.distinct_people_estimate,
    "filter-options": dashboard.filter_options,
    "star-status": dashboard.star_status,
}

# Panels that take the cases and a filter, which is always applied.
DASHBOARD_PANELS = {
    "overview-kpis": dashboard.overview_kpis,
    "geography-kpis": dashboard.geography_kpis,
    "judiciary-kpis": dashboard.judiciary_kpis,
    "corrections-kpis": dashboard.corrections_kpis,
    "monthly-trend": dashboard.monthly_trend,
    "month-drilldown": dashboard.month_drilldown,
    "city-type-grid": dashboard.city_type_grid,
    "top-courts-by-year": dashboard.top_courts_by_year,
    "type-verdict-matrix": dashboard.type_verdict_matrix,
    "type-release-matrix": dashboard.type_release_matrix,
    "ages-by-type-and-role": dashboard.ages_by_type_and_role,
}

# Reports that take the stored records, so they also cover crimes with no court case.
OUTCOME_REPORTS = {
    "attrition": outcomes.attrition_funnel,
    "reoffending": outcomes.reoffending,
}


def add_commands(subparsers) -> None:
    add_command(subparsers, "headline", headline, ["warehouse"], ["output"])

    parser = add_command(subparsers, "report", report, optional=["output"])
    parser.add_argument(
        "name",
        choices=[*REPORTS, *DASHBOARD_PANELS],
        metavar="NAME",
        help="%(choices)s",
    )
    _add_case_options(parser)
    parser.add_argument(
        "--month",
        type=int,
        choices=range(1, 13),
        metavar="1..12",
        help="for month-drilldown",
    )

    parser = add_command(subparsers, "page", page, optional=["charts"])
    parser.add_argument("name", choices=PAGES)
    _add_case_options(parser)
    parser = add_command(subparsers, "follow-up", follow_up, ["stored"], ["output"])
    parser.add_argument("name", choices=OUTCOME_REPORTS)

    parser = add_command(subparsers, "import-extract", import_csv, ["csv", "table"])
    parser.add_argument(
        "--declare",
        nargs="+",
        default=(),
        metavar="COLUMN=TYPE",
        help="types not to infer",
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break; files can be split",
    )

    required_paths = ["extract", "models", "labelled"]
    parser = add_command(
        subparsers, "fit-incidents", fit_incidents, required_paths, ["stop-words"]
    )
    parser.add_argument("--regions", type=int, default=regions.NUM_REGIONS)
    parser.add_argument("--topics", type=int, default=narratives.NUM_TOPICS)
    parser.add_argument(
        "--vocabulary-size", type=int, default=narratives.VOCABULARY_SIZE
    )
    add_command(subparsers, "label", label, ["rows", "models", "labelled"])

    parser = add_command(subparsers, "hotspots", find_hotspots, ["extract"], ["output"])
    parser.add_argument(
        "--radius", type=int, default=hotspots.RADIUS, help="in millionths of a degree"
    )
    parser.add_argument("--min-points", type=int, default=hotspots.MIN_POINTS)
    parser.add_argument(
        "--summary", action="store_true", help="a row per hotspot, not per place"
    )


def _add_case_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    for path_option in ("warehouse", "serving", "stored"):
        source_group.add_argument(f"--{path_option}", help=PATH_OPTIONS[path_option])
    parser.add_argument("--years", type=int, nargs="+", default=())
    for filter_option in ("crime-types", "countries", "cities"):
        parser.add_argument(f"--{filter_option}", nargs="+", default=())
    parser.add_argument("--date-role", choices=DATE_ROLES, default=NO_FILTER.date_role)


def headline(spark: SparkSession, options: Namespace) -> None:
    """Register the warehouse tables as SQL views, describe them, and report headline metrics."""
    write_or_show(build_headline_report(spark, options.warehouse), options.output)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report or dashboard panel query with optional filters."""
    cases = _load_cases(spark, options)
    case_filter = _build_selection(options)
    if options.name in REPORTS:
        report_df = REPORTS[options.name](
            cases if case_filter == NO_FILTER else case_filter.of(cases)
        )
    else:
        panel = DASHBOARD_PANELS[options.name]
        if panel is dashboard.month_drilldown:
            panel = partial(panel, month=options.month)
        report_df = panel(cases, case_filter)
    write_or_show(report_df, options.output)


def page(spark: SparkSession, options: Namespace) -> None:
    """Build the KPIs and all chart tables for a dashboard page with optional filters."""
    tables = PAGES[options.name].tables(
        _load_cases(spark, options), _build_selection(options)
    )
    for name, df in tables.items():
        print(name)
        write_or_show(df, options.charts and f"{options.charts}/{name}")


def follow_up(spark: SparkSession, options: Namespace) -> None:
    """Report attrition from crime through trial to prison, or reoffending after release."""
    write_or_show(
        OUTCOME_REPORTS[options.name](read_records(spark, options.stored)),
        options.output,
    )


def _build_selection(options: Namespace) -> CaseFilter:
    return CaseFilter(
        options.years,
        options.crime_types,
        options.countries,
        options.cities,
        options.date_role,
    )


def _load_cases(spark: SparkSession, options: Namespace) -> Cases:
    if options.warehouse:
        return StarCases.open(spark, options.warehouse)
    if options.serving:
        return served_cases(spark, options.serving)
    return LinkedCases(read_records(spark, options.stored))


def import_csv(spark: SparkSession, options: Namespace) -> None:
    """Import a CSV extract as is into the typed table that the incident jobs read."""
    type_overrides = TYPE_OVERRIDES | dict(
        spec.split("=", 1) for spec in options.declare
    )
    import_extract(
        spark, options.csv, options.table, type_overrides, not options.single_line
    )


def fit_incidents(spark: SparkSession, options: Namespace) -> None:
    """Fit and save the region and topic models for an extract, and write its labelled rows."""
    if options.stop_words:
        stop_words_df = read_parquet(spark, options.stop_words)
    else:
        stop_words_df = narratives.load_english_stop_words(spark)
    settings = job.IncidentSettings(
        options.regions, options.topics, options.vocabulary_size
    )
    result = job.run_incident_clustering(
        read_extract(spark, options.extract),
        stop_words_df,
        options.models,
        options.labelled,
        settings,
    )
    write_or_show(result.comparison())


def label(spark: SparkSession, options: Namespace) -> None:
    """Assign geolocated rows to regions using the saved models, without retraining."""
    models = [
        regions.RegionModel.load(spark, options.models, method)
        for method in regions.CLUSTERING_METHODS
    ]
    write_or_show(
        job.label_incidents(read_parquet(spark, options.rows), models), options.labelled
    )


def find_hotspots(spark: SparkSession, options: Namespace) -> None:
    """Find hotspots of any shape in an extract using density-based clustering."""
    extract_df = read_extract(spark, options.extract)
    positions_df = hotspots.find_hotspots(
        extract_df, options.radius, options.min_points
    )
    write_or_show(
        hotspots.summarise_hotspots(positions_df) if options.summary else positions_df,
        options.output,
    )
