"""Headline metrics for analysts, computed with Spark SQL over the warehouse views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.summaries import combine_single_rows
from casework.sources.tables import create_small_df
from casework.warehouse import layout
from casework.warehouse.star import describe_star, register_views

log = logging.getLogger(__name__)

_SCHEMA = """
    total_cases long, crime_types long, avg_monthly_cases double, peak_year int, peak_month int,
    peak_cases long, imprisoned_cases long, active_imprisonment_cases long,
    avg_days_in_prison double
"""
_COUNT_COLUMNS = (
    "total_cases",
    "crime_types",
    "imprisoned_cases",
    "active_imprisonment_cases",
)

_CASE_METRICS_SQL = """
    SELECT count(*) AS total_cases,
           count(DISTINCT crime_type_key) AS crime_types,
           count(imprisonment_start_date_key) AS imprisoned_cases,
           count_if(is_still_incarcerated_flag) AS active_imprisonment_cases,
           round(avg(sentence_duration), 2) AS avg_days_in_prison
    FROM fact_crime_case
"""

_MONTHLY_METRICS_SQL = """
    WITH monthly AS (
        SELECT year, month, count(*) AS cases
        FROM fact_crime_case JOIN dim_date ON crime_date_key = date_key
        GROUP BY year, month
    )
    SELECT round(avg(cases), 2) AS avg_monthly_cases,
           min_by(year, (-cases, year, month)) AS peak_year,
           min_by(month, (-cases, year, month)) AS peak_month,
           max(cases) AS peak_cases
    FROM monthly
"""


def build_headline_report(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Register the warehouse views, log their metadata and return one row of headline metrics.

    The views remain registered for ad hoc queries. If a metric's source table is missing, counts
    default to 0 and other metrics to null.
    """
    views = register_views(spark, warehouse_path)
    if log.isEnabledFor(logging.INFO):
        _log_views(describe_star(spark, views))
    metric_dfs = [create_small_df(spark, [dict.fromkeys(_COUNT_COLUMNS, 0)], _SCHEMA)]
    if layout.FACT in views:
        metric_dfs.append(spark.sql(_CASE_METRICS_SQL))
        if layout.DATE.name in views:
            metric_dfs.append(spark.sql(_MONTHLY_METRICS_SQL))
    return combine_single_rows(*metric_dfs)


def _log_views(catalog: DataFrame) -> None:
    column_info = F.struct(
        "position", F.concat_ws(" ", "column_name", "data_type").alias("text")
    )
    view_summaries = catalog.groupBy("table_name", "row_count").agg(
        F.array_join(F.sort_array(F.collect_list(column_info))["text"], ", ")
    )
    for summary in sorted(view_summaries.collect()):
        log.info("view %s has %d rows: %s", *summary)
