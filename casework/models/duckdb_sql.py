"""Reference DuckDB SQL for the model inputs. Tests compare its results with the Spark queries."""

from casework.warehouse.duckdb_sql import (
    CASES,
    DEFENDANTS,
    JUDGES,
    MEASURED_CASES,
    VICTIMS,
)

CASE_FEATURES = f"""
WITH {MEASURED_CASES}, {VICTIMS}, {DEFENDANTS}, {JUDGES}
SELECT crime_id, case_id, m.record_id, crime_type, verdict, court_name,
       CASE WHEN m.country IS NOT NULL THEN m.city END AS city,
       CASE WHEN m.city IS NOT NULL THEN m.country END AS country,
       victim_gender,
       coalesce(victim_age, 0)::DOUBLE AS victim_age,
       coalesce(defendant_age, 0)::DOUBLE AS defendant_age,
       coalesce(judge_years_of_experience, 0)::DOUBLE AS judge_years_of_experience,
       coalesce(year(crime_date), 0)::DOUBLE AS crime_year,
       coalesce(quarter(crime_date), 0)::DOUBLE AS crime_quarter,
       coalesce(month(crime_date), 0)::DOUBLE AS crime_month,
       coalesce(dayofweek(crime_date) + 1, 0)::DOUBLE AS crime_day_of_week,
       coalesce(days_served, 0)::DOUBLE AS sentence_duration_safe,
       is_missing_location_flag::DOUBLE AS is_missing_location_flag,
       is_missing_verdict_flag::DOUBLE AS is_missing_verdict_flag,
       has_corrections_record_flag::DOUBLE AS has_corrections_record_flag,
       is_still_incarcerated_flag::DOUBLE AS is_still_incarcerated_flag,
       coalesce(is_duration_invalid_flag, false)::DOUBLE AS is_duration_invalid_flag
FROM measured m
LEFT JOIN victims USING (victim_national_id)
LEFT JOIN defendants USING (defendant_national_id)
LEFT JOIN judges USING (judge_id)
"""

STRATIFIED_SPLIT = f"""
WITH {CASES},
decided AS (
    SELECT crime_id, case_id, record_id, trim(verdict, ' ') AS verdict
    FROM cases WHERE verdict IS NOT NULL
),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY verdict) AS n,
           row_number() OVER (
               PARTITION BY verdict ORDER BY case_id, crime_id, record_id NULLS FIRST) AS position
    FROM decided
)
SELECT crime_id, case_id, record_id, verdict,
       if(n = 1 OR position <= least(round(0.8 * n), n - 1), 'train', 'test') AS split,
       if(split = 'test', 1, (SELECT count(*) / count(DISTINCT verdict) FROM decided) / n)
           AS sample_weight
FROM numbered
"""
