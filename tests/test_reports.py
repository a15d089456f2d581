"""Tests comparing reports built from records or the warehouse with reference SQL."""

import datetime as dt
import re
import shutil

import pytest

from casework.reports import dashboard, duckdb_sql, geography, queries
from casework.reports.selection import CaseFilter
from casework.warehouse.duckdb_sql import CASES
from casework.warehouse.queries import load_linked_cases
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import (
    LATER_TIMESTAMP,
    case,
    case_id,
    make_police_record,
    make_corrections_record,
    write_tables,
)


def test_case_filter_applies_all_criteria_using_its_date_role(spark, tables):
    case_filter = CaseFilter(
        [2023, 2024], ["Theft"], [], ["L'Esquerel", "Unknown"], "verdict_date"
    )
    sql = f"""
        WITH {CASES}
        SELECT year(verdict_date) AS year, month(verdict_date) AS month, count(*) AS case_count
        FROM cases
        WHERE year(verdict_date) IN (2023, 2024) AND crime_type = 'Theft'
          AND city IN ('L''Esquerel', 'Unknown') AND country IS NOT NULL
        GROUP BY ALL
    """
    assert run_sql(sql, tables).num_rows > 0
    assert_matches_sql(
        dashboard.monthly_trend(load_linked_cases(spark, tables), case_filter),
        sql,
        tables,
    )
    with pytest.raises(ValueError, match="date role"):
        CaseFilter(date_role="birthday")


def test_distinct_people_estimates_are_close_to_exact_counts(spark, tables):
    exact_counts = run_sql(duckdb_sql.DISTINCT_PEOPLE, tables).to_pylist()
    estimates = queries.distinct_people_estimate(spark, tables).collect()
    estimates_by_group = {(row.country, row.year): row for row in estimates}
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        for role in ("victims", "defendants"):
            estimate = estimates_by_group[row["country"], row["year"]][role]
            assert estimate == pytest.approx(row[role], rel=0.05, abs=2)


def test_report_prunes_columns_and_pushes_down_filters(spark, tables, capsys):
    filtered_cases = CaseFilter(countries=["Isenwall"]).of(
        load_linked_cases(spark, tables)
    )
    geography.top_cities(filtered_cases).explain("formatted")
    plan = capsys.readouterr().out
    scans = re.findall("ReadSchema: (.*)", plan)
    assert {frozenset(re.findall(r"(\w+):", scan)) for scan in scans} == {
        frozenset({"crime_id", "crime_type", "crime_date", "country", "city"}),
        frozenset({"case_id", "linked_crime_id", "crime_type"}),
        frozenset({"linked_case_id"}),
    }
    assert "EqualTo(country,Isenwall)" in plan
    assert "TakeOrderedAndProject" in plan


def test_reoffence_requires_conviction_in_another_case_within_365_days(spark, tmp_path):
    release_date = make_corrections_record(1)["release_date"]
    day_offsets = {1: 3, 2: 0, 3: 365, 4: 10, 5: 366}
    data_dir = write_tables(
        tmp_path,
        police_records=[
            make_police_record(
                i, crime_date=release_date + dt.timedelta(day_offsets[i])
            )
            for i in day_offsets
        ],
        court_records=[
            *map(case, day_offsets),
            case(4, verdict="Not Guilty", ingested_at=LATER_TIMESTAMP),
        ],
        corrections_records=[
            make_corrections_record(1),
            make_corrections_record(2),
            make_corrections_record(3, defendant_national_id="000000021"),
        ],
    )
    [row] = collect_sorted_rows(queries.reoffending_after_release(spark, data_dir))
    assert row == (2024, "Early Parole", 3, 2, 200 / 3, (365 + 3) / 2)
