"""Test feed queries against reference SQL, and each blocking rule on a synthetic invalid message."""

import pytest

from casework.operators.rules import failed_rule_names
from casework.sources.streams import LINE_SCHEMA
from casework.sources.tables import create_small_df
from casework.streaming import duckdb_sql, queries
from casework.streaming.feeds import CORRECTIONS, COURT, POLICE
from casework.streaming.quality import rule_flags
from tests.compare import assert_matches_sql, parametrize_queries, collect_sorted_rows
from tests.made_up import (
    corrections_message,
    court_message,
    crime_id,
    make_batch_lines,
    police_message,
)


@parametrize_queries(
    {
        queries.police_rule_flags: duckdb_sql.POLICE_RULE_FLAGS,
        queries.court_rule_flags: duckdb_sql.COURT_RULE_FLAGS,
        queries.corrections_rule_flags: duckdb_sql.CORRECTIONS_RULE_FLAGS,
        queries.feed_rule_summary: duckdb_sql.RULE_SUMMARY,
        queries.national_id_canonical: duckdb_sql.NATIONAL_IDS,
        queries.feed_unlisted_values: duckdb_sql.UNLISTED_VALUES,
        queries.feed_delivery_lag: duckdb_sql.DELIVERY_LAG,
        queries.court_late_parent_retry: duckdb_sql.LATE_PARENT_OUTCOMES,
        queries.corrections_late_parent_retry: duckdb_sql.LATE_CASE_OUTCOMES,
        queries.live_crime_counts: duckdb_sql.LIVE_COUNTS,
        queries.court_records_upsert: duckdb_sql.LATEST_CASES,
    }
)
def test_query_matches_sql(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


RULE_VIOLATION_PAYLOADS = {
    POLICE: {
        "": police_message(1, victim={"age": None}),
        "crime_id_invalid": police_message(1, crime_id=crime_id(0xA).lower()),
        "crime_type_invalid": police_message(1, crime_type="Arson"),
        "crime_date_invalid": police_message(1, crime_date="2025-03-01"),
        "victim_national_id_invalid": police_message(1, victim={"national_id": "1234"}),
        "victim_dob_invalid": police_message(1, victim={"date_of_birth": "2001-02-29"}),
        "age_mismatch": police_message(1, crime_date="2025-02-28T23:59:59"),
        "age_mismatch,crime_type_invalid": police_message(
            1, crime_type="", victim={"age": 0}
        ),
    },
    COURT: {
        "": court_message(1, bail_amount=0, defendant={"date_of_birth": "unknown"}),
        "case_id_invalid": court_message(1, case_id=None),
        "linked_crime_id_invalid": court_message(1, linked_crime_id="CR-1"),
        "case_status_invalid": court_message(1, case_status="Open"),
        "defendant_id_invalid": court_message(1, defendant=None),
        "negative_bail": court_message(1, bail_amount=-0.01),
        "negative_fine": court_message(1, fine_amount=-3),
        "verdict_date_invalid": court_message(1, verdict_date="15/06/2025"),
        "age_mismatch": court_message(1, verdict_date="16-Jun-2025"),
    },
    CORRECTIONS: {
        "": corrections_message(1, release_date="2025-07-01"),
        "record_id_invalid": corrections_message(1, record_id=crime_id(1)),
        "linked_case_id_invalid": corrections_message(1, linked_case_id=" "),
        "defendant_id_invalid": corrections_message(
            1, defendant={"national_id": "ID-1"}
        ),
        "start_date_invalid": corrections_message(
            1, imprisonment_start_date="1.7.2025"
        ),
        "release_date_invalid": corrections_message(1, release_date="soon"),
        "release_before_start": corrections_message(1, release_date="30.06.2025"),
    },
}


@pytest.mark.parametrize("feed", RULE_VIOLATION_PAYLOADS, ids=lambda feed: feed.name)
def test_each_rule_flags_expected_violation(spark, feed):
    violations = RULE_VIOLATION_PAYLOADS[feed]
    assert set(feed.rule_names) <= set(violations)
    flags = rule_flags(
        create_small_df(spark, make_batch_lines(0, violations.values()), LINE_SCHEMA),
        feed,
    )
    failed_rules = flags.select("line_id", failed_rule_names(feed.rule_names))
    assert collect_sorted_rows(failed_rules) == list(enumerate(violations))
