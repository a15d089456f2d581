"""DuckDB reference SQL for the summary served after a refresh; tests compare it with Spark's."""

from casework.streaming.duckdb_sql import FEED_STAGES

SERVED_SUMMARY = f"""
WITH {FEED_STAGES},
crimes AS (
    SELECT crime_id, crime_type, crime_date FROM police_records
    UNION ALL SELECT crime_id, crime_type, event_date FROM police_gold
),
trials AS (
    SELECT case_id, linked_crime_id, crime_type AS charge FROM court_records
    UNION ALL SELECT case_id, linked_crime_id, crime_type FROM court_gold
),
stays AS (
    SELECT linked_case_id, imprisonment_start_date AS start, release_date FROM corrections_records
    UNION ALL SELECT linked_case_id, event_date, release_date FROM corrections_gold
)
SELECT coalesce(crimes.crime_type, charge) AS crime_type, year(crime_date)::INT AS year,
       count(*) AS case_count, count(start) AS imprisoned_cases,
       count(start) FILTER (release_date IS NULL) AS still_incarcerated
FROM crimes JOIN trials ON crime_id = linked_crime_id LEFT JOIN stays ON case_id = linked_case_id
WHERE coalesce(crimes.crime_type, charge) IS NOT NULL AND crime_date IS NOT NULL
GROUP BY ALL
"""
