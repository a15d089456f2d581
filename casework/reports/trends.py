"""Reports on case counts by time period and crime type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.dates import day_name, month_name
from casework.functions.numbers import percent
from casework.operators.summaries import grand_total
from casework.warehouse.cases import WEIGHT, Cases, case_count


def yearly_counts(
    cases: Cases, date_col: str, *attributes: str, into: str
) -> DataFrame:
    """Count cases by `attributes` and the `year` of `date_col`, excluding nulls."""
    return (
        cases.having(date_col, *attributes)
        .weighted(date_col, *attributes)
        .groupBy(*attributes, F.year(date_col).alias("year"))
        .agg(case_count().alias(into))
    )


def monthly_counts(cases: Cases, date_col: str, into: str = "case_count") -> DataFrame:
    """Count cases by the `year` and `month` of `date_col`."""
    return (
        cases.having(date_col)
        .weighted(date_col)
        .groupBy(F.year(date_col).alias("year"), F.month(date_col).alias("month"))
        .agg(case_count().alias(into))
    )


def cases_by_period(cases: Cases) -> DataFrame:
    """Count cases per year, month and day of the crime date, rolled up from daily counts."""
    daily_counts_df = cases.count_by("crime_date", into=WEIGHT).withColumns(
        {
            "year": F.year("crime_date"),
            "month": F.month("crime_date"),
            "day": F.dayofmonth("crime_date"),
            "month_name": month_name("crime_date"),
            "day_name": day_name("crime_date"),
        }
    )
    day_cols = ["year", "month", "day", "month_name", "day_name"]
    level = (
        F.when(F.isnull("month"), "year")
        .when(F.isnull("day"), "month")
        .otherwise("day")
    )
    return (
        daily_counts_df.groupingSets(
            [["year"], ["year", "month", "month_name"], day_cols], *day_cols
        )
        .agg(case_count().alias("crime_count"))
        .select(level.alias("level"), *day_cols, "crime_count")
    )


def cases_by_weekday(cases: Cases) -> DataFrame:
    """Count cases by the crime date's day of the week; `day_order` starts at 1 for Monday."""
    return (
        cases.having("crime_date")
        .weighted("crime_date")
        .groupBy((F.weekday("crime_date") + 1).alias("day_order"))
        .agg(
            day_name(F.min("crime_date")).alias("day_name"),
            case_count().alias("crime_count"),
        )
        .select("day_name", "day_order", "crime_count")
    )


def crime_type_share(cases: Cases) -> DataFrame:
    """Count cases per crime type, with the percentage of the total as a number and a label."""
    counts_df = cases.count_by("crime_type", into="crime_count")
    share = percent("crime_count", grand_total(counts_df, "crime_count"), 2)
    label = F.format_string("%.2f%%", "share_pct")
    return counts_df.withColumn("share_pct", share).withColumn("crime_share", label)


def crime_type_by_year(cases: Cases) -> DataFrame:
    """Count cases per crime type and crime year."""
    return yearly_counts(cases, "crime_date", "crime_type", into="total_cases")
