"""Tests for the case spine, dimensions, fact table and audits."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casework.operators.frames import SchemaError
from casework.sources.records import read_records
from casework.sources.tables import read_table
from casework.warehouse import audits, duckdb_sql, people, queries
from casework.warehouse.cases import WEIGHT
from tests.compare import assert_matches_sql, parametrize_queries, collect_sorted_rows
from tests.made_up import (
    case,
    case_id,
    make_police_record,
    crime_id,
    make_corrections_record,
    write_tables,
)

JOIN_QUERIES = {
    queries.case_spine: duckdb_sql.CASE_SPINE,
    queries.record_link_audit: duckdb_sql.BROKEN_LINKS,
    queries.spine_fanout_audit: duckdb_sql.SPINE_FANOUT,
}


@parametrize_queries(
    {
        **JOIN_QUERIES,
        queries.dim_date: duckdb_sql.CALENDAR,
        queries.dim_city: duckdb_sql.CITIES,
        queries.dim_value_lists: duckdb_sql.VALUE_LISTS,
        queries.person_id_conflicts: duckdb_sql.SHARED_NATIONAL_IDS,
    }
)
def test_query_matches_sql(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


def test_case_spine_does_not_require_corrections_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, police_records=[make_police_record(1)], court_records=[case(1)]
    )
    spine_df = queries.case_spine(spark, data_dir)
    assert collect_sorted_rows(spine_df, "case_id", "crime_type", "record_id") == [
        (case_id(1), "Theft", None)
    ]


def test_large_join_fanout_is_counted_without_materializing_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        police_records=[make_police_record(1)] * 3_000,
        court_records=[
            case(i % 1_500, linked_crime_id=crime_id(1)) for i in range(3_000)
        ],
        corrections_records=[
            make_corrections_record(number, linked_case_id=case_id(1))
            for number in range(3_000)
        ],
    )
    weighted_df = queries.load_linked_cases(spark, data_dir).weighted(
        "city", "verdict", "release_reason"
    )
    assert collect_sorted_rows(weighted_df, "release_reason", WEIGHT) == [
        (None, 3_000 * 2_998),
        ("Early Parole", 3_000 * 2 * 3_000),
    ]


@pytest.mark.parametrize("rows", ["different", "copies"])
def test_join_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, tmp_path, rows
):
    numbers = [i if rows == "different" else 0 for i in range(2_000)]
    data_dir = write_tables(
        tmp_path,
        police_records=[
            make_police_record(1, officer_id=f"OFC-{number}") for number in numbers
        ],
        court_records=[case(number, linked_crime_id=crime_id(1)) for number in numbers],
    )
    spine_df = queries.case_spine(spark, data_dir)
    partition_sizes = [
        size for _, size in spine_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000**2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
    assert (
        spine_df.select("officer_id", "case_id").distinct().count()
        == len(set(numbers)) ** 2
    )


def test_defendant_age_can_be_computed_as_of_verdict_date(spark, tmp_path):
    birth_date = make_police_record(1)["crime_date"].replace(year=1990, month=4)
    court_record = case(1, defendant_date_of_birth=birth_date, defendant_age=34)
    data_dir = write_tables(
        tmp_path, police_records=[make_police_record(1)], court_records=[court_record]
    )
    records = read_records(spark, data_dir)
    columns = ("defendant_age", "defendant_is_age_corrected_flag")
    assert collect_sorted_rows(people.resolve_defendants(records), *columns) == [
        (33, True)
    ]
    assert collect_sorted_rows(
        people.resolve_defendants(records, "verdict_date"), *columns
    ) == [(34, False)]
