"""KPIs and panels for the dashboard pages, filtered by a user's `CaseFilter`.

Pages with several KPIs aggregate their cases once by the required attributes and derive every KPI
from that small checkpointed aggregate. Ties are broken by name in ascending order.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.dates import month_name
from casework.functions.numbers import percent
from casework.operators.numbering import add_list_positions
from casework.operators.summaries import (
    most_frequent,
    densify_matrix,
    top_n_with_rank,
    combine_single_rows,
    top_n,
)
from casework.reports.courts import (
    GUILTY,
    NOT_GUILTY,
    VERDICT_GROUPS,
    days_to_verdict,
    verdict_group,
)
from casework.reports.prisons import is_imprisoned
from casework.reports.selection import NO_FILTER, CaseFilter
from casework.reports.trends import monthly_counts
from casework.sources.storage import checkpoint
from casework.warehouse.cases import WEIGHT, Cases, case_count, weighted_case_mean

PANEL_SIZE = 10


def _aggregate_weighted(
    weighted_df: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Group by `keys`, summing the case weights and computing any extra named aggregates."""
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    return weighted_df.groupBy(*keys).agg(case_count().alias(WEIGHT), *agg_exprs)


def filter_options(cases: Cases) -> DataFrame:
    """Return the options for the five filters, each list numbered from 1 in display order."""

    def build_option(
        list_name: str, value: Column, sort_key: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(list_name).alias("list_name"),
            value.cast("string").alias("value"),
            (F.lit(0) if sort_key is None else sort_key).alias("number"),
        )

    is_on_dashboard = (
        F.isnotnull("crime_type") & F.isnotnull("city") & F.isnotnull("country")
    )
    month = F.trunc("crime_date", "month").alias("month")
    distinct_values = (
        cases.weighted("crime_date", "crime_type", "city", "country")
        .select(month, "crime_type", is_on_dashboard.alias("shown"))
        .distinct()
    )
    case_options = F.array(
        build_option("year", F.year("month"), F.year("month")),
        build_option(
            "month", F.when(F.col("shown"), month_name("month")), F.month("month")
        ),
        build_option("crime_type", F.col("crime_type")),
    )
    location_options = F.array(
        build_option("city", F.col("city")), build_option("country", F.col("country"))
    )
    options = (
        distinct_values.select(F.inline(case_options))
        .unionByName(cases.cities().select(F.inline(location_options)))
        .where(F.isnotnull("value"))
        .distinct()
    )
    numbered_options = add_list_positions(
        options, ["number", "value"], "position", within=["list_name"]
    )
    return numbered_options.select("list_name", "value", F.col("position").cast("int"))


def star_status(cases: Cases) -> DataFrame:
    """Count the warehouse's cases and its distinct crime type, city, court and judge names."""
    counts = _aggregate_weighted(
        cases.weighted("crime_type", "court_name"), "crime_type", "court_name"
    )
    return combine_single_rows(
        counts.agg(
            case_count().alias("total_cases"),
            F.count_distinct("crime_type").alias("crime_types"),
            F.count_distinct("court_name").alias("courts"),
        ),
        cases.cities().agg(F.count_distinct("city").alias("cities")),
        cases.judges().agg(F.count_distinct("judge_name").alias("judges")),
    ).select("total_cases", "crime_types", "cities", "courts", "judges")


def overview_kpis(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return case totals, the monthly mean and peak, and the most and least common crime types.

    The latest month is still incomplete, so it is excluded from the mean and the peak.
    """
    filtered_cases = selection.of(cases).weighted(selection.date_role, "crime_type")
    month = F.trunc(selection.date_role, "month").alias("month")
    counts = checkpoint(_aggregate_weighted(filtered_cases, month, "crime_type"))

    complete_months = counts.where(F.col("month") < counts.agg(F.max("month")).scalar())
    peak_month = most_frequent("month", WEIGHT)
    monthly_metrics = _aggregate_weighted(complete_months, "month").agg(
        F.coalesce(F.avg(WEIGHT), F.lit(0.0)).alias("avg_monthly_cases"),
        F.year(peak_month).alias("peak_year"),
        F.month(peak_month).alias("peak_month"),
        F.max(WEIGHT).alias("peak_cases"),
    )
    type_counts = _aggregate_weighted(counts, "crime_type")
    totals = type_counts.agg(
        case_count().alias("total_cases"), F.count("*").alias("crime_types")
    )
    type_metrics = type_counts.agg(
        most_frequent("crime_type", WEIGHT).alias("most_common_crime"),
        percent(F.max(WEIGHT), F.sum(WEIGHT), 2).alias("most_common_share_pct"),
        F.min_by("crime_type", F.struct(WEIGHT, "crime_type")).alias(
            "least_common_crime"
        ),
        percent(F.min(WEIGHT), F.sum(WEIGHT), 2).alias("least_common_share_pct"),
    )
    return combine_single_rows(totals, monthly_metrics, type_metrics)


def geography_kpis(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return the city with the most cases and the mean case count per city name."""
    city_counts = selection.of(cases).count_by("city", "country", into=WEIGHT)
    sort_key = F.struct(-F.col(WEIGHT), "city", "country")
    return combine_single_rows(
        city_counts.agg(
            F.least(F.count("*"), F.lit(PANEL_SIZE))
            .cast("int")
            .alias("cities_in_view"),
            F.min_by("city", sort_key).alias("top_city"),
            F.min_by("country", sort_key).alias("top_country"),
            F.max(WEIGHT).alias("top_city_cases"),
        ),
        _aggregate_weighted(city_counts, "city").agg(
            F.avg(WEIGHT).alias("avg_cases_per_city")
        ),
    )


def judiciary_kpis(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return adjudicated case count, conviction rate, busiest court and mean days to verdict."""
    filtered_cases = selection.of(cases).weighted(
        "court_name", "verdict", "crime_date", "verdict_date"
    )
    has_valid_delay = days_to_verdict() >= 0
    court_metrics = _aggregate_weighted(
        filtered_cases,
        "court_name",
        decided=case_count(F.isnotnull("verdict")),
        guilty=case_count(verdict_group() == GUILTY),
        tried=case_count(verdict_group().isin(GUILTY, NOT_GUILTY)),
        timed=case_count(has_valid_delay),
        days=F.sum(F.when(has_valid_delay, days_to_verdict() * F.col(WEIGHT))),
    ).withColumn(
        "named_cases", F.when(F.isnotnull("court_name"), F.col(WEIGHT)).otherwise(0)
    )
    conviction_rate = F.coalesce(percent(F.sum("guilty"), F.sum("tried")), F.lit(0.0))
    return court_metrics.agg(
        F.coalesce(F.sum("decided"), F.lit(0)).alias("adjudicated_cases"),
        conviction_rate.alias("conviction_rate_pct"),
        most_frequent("court_name", "named_cases").alias("busiest_court"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_days_to_verdict"),
    )


def corrections_kpis(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return imprisonment counts, min/max rates, mean days served and the top release reason."""
    filtered_cases = selection.of(cases).weighted(
        "crime_type",
        "imprisonment_start_date",
        "release_date",
        "release_reason",
        "days_served",
    )
    counts = checkpoint(
        _aggregate_weighted(
            filtered_cases,
            "crime_type",
            F.when(F.isnotnull("release_date"), F.col("release_reason")).alias(
                "reason"
            ),
            imprisoned=case_count(is_imprisoned()),
            held=case_count(is_imprisoned() & F.isnull("release_date")),
            served=case_count(F.isnotnull("days_served")),
            days=F.sum(F.col("days_served") * F.col(WEIGHT)),
        )
    )
    totals = counts.agg(
        F.coalesce(F.sum("imprisoned"), F.lit(0)).alias("imprisoned_cases"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("currently_incarcerated"),
        F.try_divide(F.sum("days"), F.sum("served")).alias("avg_days_served"),
    )
    rate_metrics = _aggregate_weighted(
        counts, "crime_type", rate=percent(F.sum("imprisoned"), F.sum(WEIGHT), 2)
    ).agg(
        most_frequent("crime_type", "rate").alias("highest_rate_type"),
        F.max("rate").alias("highest_rate_pct"),
        F.min_by("crime_type", F.struct("rate", "crime_type")).alias(
            "lowest_rate_type"
        ),
        F.min("rate").alias("lowest_rate_pct"),
    )
    top_reason = _aggregate_weighted(counts.where(F.isnotnull("reason")), "reason").agg(
        most_frequent("reason", WEIGHT).alias("top_release_reason"),
        F.max(WEIGHT).alias("top_release_cases"),
    )
    return combine_single_rows(totals, rate_metrics, top_reason)


def monthly_trend(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Count cases per month, using the filter's date role."""
    return monthly_counts(selection.of(cases), selection.date_role)


def filtered_trend(cases: Cases, selections: Mapping[str, CaseFilter]) -> DataFrame:
    """Compute `monthly_trend` for several named filters in a single pass over the cases."""
    conditions = {
        name: selection.conditions() for name, selection in selections.items()
    }
    attributes = sorted(
        {attribute for predicates in conditions.values() for attribute in predicates}
    )

    def build_match_struct(name: str) -> Column:
        is_match = reduce(operator.and_, conditions[name].values())
        matched_date = F.when(is_match, F.col(selections[name].date_role))
        return F.struct(F.lit(name).alias("selection"), matched_date.alias("date"))

    return (
        cases.weighted(*attributes)
        .select(WEIGHT, F.inline(F.array(*map(build_match_struct, selections))))
        .where(F.isnotnull("date"))
        .groupBy(
            "selection", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(case_count().alias("case_count"))
    )


def month_drilldown(
    cases: Cases, selection: CaseFilter = NO_FILTER, month: int | None = None
) -> DataFrame:
    """Count cases per year and day for one calendar month, defaulting to the first with cases."""
    date_col = selection.date_role
    daily_counts = selection.of(cases).count_by(date_col, into="crime_count")
    if month is None:
        daily_counts = checkpoint(daily_counts)
        month = daily_counts.agg(F.min(F.month(date_col))).scalar()
    return daily_counts.where(F.month(date_col) == month).select(
        F.year(date_col).alias("year"),
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        "crime_count",
    )


def city_type_grid(
    cases: Cases, selection: CaseFilter = NO_FILTER, limit: int = PANEL_SIZE
) -> DataFrame:
    """Return a zero-filled matrix of case counts for the top cities and their top crime types.

    Cities are ranked as (name, country) pairs, but the matrix aggregates each name across countries.
    """
    counts = checkpoint(
        selection.of(cases).count_by("city", "country", "crime_type", into=WEIGHT)
    )
    top_cities = top_n(
        _aggregate_weighted(counts, "city", "country"),
        limit,
        F.desc(WEIGHT),
        "city",
        "country",
    )
    city_type_counts = checkpoint(
        _aggregate_weighted(
            counts.join(top_cities, "city", "left_semi"), "city", "crime_type"
        )
    )
    top_types = top_n(
        _aggregate_weighted(city_type_counts, "crime_type"),
        limit,
        F.desc(WEIGHT),
        "crime_type",
    )
    type_names = top_types.agg(F.collect_list("crime_type")).scalar()
    return (
        densify_matrix(city_type_counts, "city", "crime_type", WEIGHT, type_names)
        .where(F.array_contains(type_names, F.col("crime_type")))
        .toDF("city_name", "crime_type", "crime_count")
    )


def top_courts_by_year(
    cases: Cases, selection: CaseFilter = NO_FILTER, limit: int = PANEL_SIZE
) -> DataFrame:
    """Count cases per verdict year for the top courts; the ranking includes undated verdicts."""
    filtered_cases = (
        selection.of(cases).having("court_name").weighted("court_name", "verdict_date")
    )
    counts = checkpoint(
        _aggregate_weighted(
            filtered_cases, "court_name", F.year("verdict_date").alias("year")
        )
    )
    court_totals = counts.groupBy("court_name").agg(case_count().alias("court_cases"))
    top_courts = top_n_with_rank(
        court_totals, limit, F.desc("court_cases"), "court_name", into="court_rank"
    )
    return (
        counts.where(F.isnotnull("year"))
        .join(top_courts, "court_name")
        .withColumnRenamed(WEIGHT, "case_count")
        .select("court_name", "year", "court_rank", "court_cases", "case_count")
    )


def type_verdict_matrix(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return the count and share of each of the three verdict groups per crime type."""
    adjudicated_cases = (
        selection.of(cases).having("verdict").weighted("crime_type", "verdict")
    )
    counts = _aggregate_weighted(
        adjudicated_cases, "crime_type", verdict_group().alias("verdict_group")
    )
    return _compute_row_shares(
        counts, "verdict_group", "case_count", F.lit(list(VERDICT_GROUPS))
    )


def type_release_matrix(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return the count and share per crime type of every release reason in the filtered cases."""
    released_cases = selection.of(cases).having("release_date")
    counts = released_cases.count_by("crime_type", "release_reason", into=WEIGHT)
    return _compute_row_shares(counts, "release_reason", "released_cases")


def _compute_row_shares(
    counts: DataFrame,
    category_col: str,
    count_col: str,
    categories: Column | None = None,
) -> DataFrame:
    matrix = densify_matrix(
        checkpoint(counts), "crime_type", category_col, WEIGHT, categories
    )
    share = percent(WEIGHT, F.sum(WEIGHT).over(Window.partitionBy("crime_type")))
    return matrix.withColumn("share_pct", share).withColumnRenamed(WEIGHT, count_col)


def ages_by_type_and_role(cases: Cases, selection: CaseFilter = NO_FILTER) -> DataFrame:
    """Return mean victim and defendant age per crime type in long format for grouped bar charts."""
    return (
        selection.of(cases)
        .having("victim_national_id", "defendant_national_id")
        .weighted("crime_type", "victim_age", "defendant_age")
        .groupBy("crime_type")
        .agg(
            weighted_case_mean(F.col("victim_age"), 1).alias("Victim"),
            weighted_case_mean(F.col("defendant_age"), 1).alias("Defendant"),
        )
        .unpivot("crime_type", ["Victim", "Defendant"], "role", "avg_age")
    )
