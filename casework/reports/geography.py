"""Case counts by location. Cities are keyed by (name, country); 'Unknown' is a regular value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.numbers import percent
from casework.operators.frames import union_all
from casework.operators.summaries import top_n_with_rank
from casework.reports.trends import yearly_counts
from casework.warehouse.cases import Cases

_COLUMN_ALIASES = {"city": "city_name", "country": "country_name"}
_CITY_COLUMNS = tuple(_COLUMN_ALIASES.values())


def top_cities(cases: Cases, limit: int = 10) -> DataFrame:
    """Return the top cities ranked by case count, breaking ties by city, then country."""
    counts = cases.count_by("city", "country", into="crime_count").withColumnsRenamed(
        _COLUMN_ALIASES
    )
    return top_n_with_rank(counts, limit, F.desc("crime_count"), *_CITY_COLUMNS)


def city_crime_types(cases: Cases) -> DataFrame:
    """Count cases per city and crime type."""
    counts = cases.count_by("city", "country", "crime_type", into="crime_count")
    return counts.withColumnsRenamed(_COLUMN_ALIASES)


def city_yearly_cases(cases: Cases) -> DataFrame:
    """Count cases per city and year, with the change from the city's previous year with cases."""
    previous_count = F.lag("crime_count").over(
        Window.partitionBy(*_CITY_COLUMNS).orderBy("year")
    )
    change = F.col("crime_count") - F.col("previous_year_cases")
    return (
        yearly_counts(cases, "crime_date", "city", "country", into="crime_count")
        .withColumnsRenamed(_COLUMN_ALIASES)
        .withColumn("previous_year_cases", previous_count)
        .withColumn("change_pct", percent(change, "previous_year_cases", 2))
    )


def city_yoy_leaders(cases: Cases, limit: int = 10) -> DataFrame:
    """Return the top year-over-year changes, ranked by both signed and absolute percentage."""
    changes = city_yearly_cases(cases).where(F.isnotnull("previous_year_cases"))
    rankings = {"rise": F.col("change_pct"), "swing": F.abs("change_pct")}
    return union_all(
        top_n_with_rank(changes, limit, measure.desc(), *_CITY_COLUMNS, "year").select(
            F.lit(name).alias("ranking"), "rank", *changes.columns
        )
        for name, measure in rankings.items()
    )
