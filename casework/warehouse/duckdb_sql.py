"""What the warehouse queries return, stated in plain DuckDB SQL. The tests compare the two."""

# Every case with all its attributes, for use in a WITH clause.
CASES = """
cases AS (
    SELECT p.crime_id, c.case_id, r.record_id,
           coalesce(p.source_system, c.source_system) AS source_system,
           coalesce(p.crime_type, c.crime_type) AS crime_type,
           p.crime_date, p.country, p.city, p.latitude, p.longitude, p.officer_id,
           p.victim_national_id, c.verdict, c.verdict_date, c.judge_id, c.court_name,
           c.bail_amount, c.fine_amount, c.sentence_type, c.defendant_national_id,
           c.defendant_name, r.prison_name, r.imprisonment_start_date, r.release_date,
           r.release_reason
    FROM police_records p
    JOIN court_records c ON p.crime_id = c.linked_crime_id
    LEFT JOIN corrections_records r ON r.linked_case_id = c.case_id
)"""


def age_sql(birth: str, on: str) -> str:
    """Completed years between two dates."""
    not_yet = f"(month({on}), day({on})) < (month({birth}), day({birth}))"
    return f"(year({on}) - year({birth}) - ({not_yet})::INT)::INT"


def _first_non_null_sql(column: str, id_column: str) -> str:
    return f"first({column} ORDER BY ingested_at, {id_column}) FILTER ({column} IS NOT NULL)"


JUDGES = f"""
judges AS (
    SELECT judge_id,
           {_first_non_null_sql("judge_name", "case_id")} AS judge_name,
           {_first_non_null_sql("judge_gender", "case_id")} AS judge_gender,
           {_first_non_null_sql("judge_experience", "case_id")} AS judge_years_of_experience
    FROM court_records WHERE judge_id IS NOT NULL GROUP BY judge_id
)"""

VICTIMS = f"""
victims AS (
    SELECT victim_national_id, victim_full_name, victim_date_of_birth,
           coalesce(true_age, reported_age) AS victim_age, victim_gender, victim_nationality,
           coalesce(true_age <> reported_age, false) AS victim_is_age_corrected_flag
    FROM (
        SELECT *, victim_age AS reported_age,
               {age_sql("victim_date_of_birth", "crime_date")} AS true_age
        FROM police_records
        WHERE victim_national_id IS NOT NULL
          AND crime_id IN (SELECT linked_crime_id FROM court_records)
        QUALIFY row_number() OVER (
            PARTITION BY victim_national_id ORDER BY ingested_at, crime_id) = 1
    )
)"""

DEFENDANTS = f"""
in_court AS (
    SELECT defendant_national_id,
           {_first_non_null_sql("defendant_name", "case_id")} AS court_name,
           {_first_non_null_sql("defendant_date_of_birth", "case_id")} AS born,
           {_first_non_null_sql("defendant_age", "case_id")} AS reported_age,
           min(crime_date) AS first_crime
    FROM court_records
    JOIN (SELECT crime_id, crime_date FROM police_records) ON crime_id = linked_crime_id
    WHERE defendant_national_id IS NOT NULL GROUP BY ALL
),
in_prison AS (
    SELECT defendant_national_id,
           {_first_non_null_sql("record_id", "record_id")} AS record_id,
           {_first_non_null_sql("defendant_full_name", "record_id")} AS prison_name
    FROM corrections_records GROUP BY ALL
),
defendants AS (
    SELECT defendant_national_id, record_id,
           coalesce(court_name, prison_name) AS defendant_full_name,
           coalesce({age_sql("born", "first_crime")}, reported_age) AS defendant_age,
           court_name IS NULL AND prison_name IS NOT NULL AS is_cross_imputed_flag,
           coalesce({age_sql("born", "first_crime")} <> reported_age, false)
               AS defendant_is_age_corrected_flag
    FROM in_court LEFT JOIN in_prison USING (defendant_national_id)
)"""

# The cases with days served and the five flags.
MEASURED_CASES = f"""{CASES},
measured AS (
    SELECT *,
           CASE WHEN release_date >= imprisonment_start_date
                THEN release_date - imprisonment_start_date END::INT AS days_served,
           latitude IS NULL OR longitude IS NULL AS is_missing_location_flag,
           verdict_date IS NULL AS is_missing_verdict_flag,
           record_id IS NOT NULL AS has_corrections_record_flag,
           imprisonment_start_date IS NOT NULL AND release_date IS NULL
               AS is_still_incarcerated_flag,
           release_date < imprisonment_start_date AS is_duration_invalid_flag
    FROM cases
)"""

CASE_SPINE = f"WITH {CASES} SELECT * FROM cases"

# The fact table with every key replaced by the value that it points to.
FACT_VALUES = f"""
WITH {MEASURED_CASES}
SELECT crime_id, case_id, crime_type, court_name, judge_id, officer_id, victim_national_id,
       sentence_type, verdict, defendant_national_id, crime_date, verdict_date,
       imprisonment_start_date, release_date, release_reason, days_served, COLUMNS('_flag$'),
       CASE WHEN m.country IS NOT NULL THEN m.city END AS city,
       CASE WHEN m.city IS NOT NULL THEN m.country END AS country,
       CASE WHEN NOT isnan(m.latitude) AND NOT isnan(m.longitude) THEN m.latitude END AS latitude,
       CASE WHEN NOT isnan(m.latitude) AND NOT isnan(m.longitude) THEN m.longitude END AS longitude
FROM measured m
"""

CALENDAR = f"""
WITH {CASES},
dates AS (
    SELECT DISTINCT
           unnest([crime_date, verdict_date, imprisonment_start_date, release_date]) AS full_date
    FROM cases
)
SELECT full_date, row_number() OVER (ORDER BY full_date) AS date_key,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       dayname(full_date) AS day_name
FROM dates WHERE full_date IS NOT NULL
"""

CITIES = f"""
WITH {CASES}
SELECT city AS city_name, country AS country_name,
       row_number() OVER (ORDER BY city, country NULLS FIRST) AS city_key
FROM (SELECT DISTINCT city, country FROM cases WHERE city IS NOT NULL)
"""

VALUE_LISTS = f"""
WITH {CASES},
entries AS (
    SELECT 'dim_crime_type' AS dimension, crime_type AS value FROM cases
    UNION SELECT 'dim_court', court_name FROM cases
    UNION SELECT 'dim_sentence_type', sentence_type FROM cases
    UNION SELECT 'dim_verdict_type', verdict FROM cases
    UNION SELECT 'dim_release_reason', release_reason FROM cases
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS value_key
FROM entries WHERE value IS NOT NULL
"""

# The next five are the hashed dimensions without their keys.
COORDINATES = f"""
WITH {CASES}
SELECT DISTINCT latitude, longitude FROM cases WHERE NOT isnan(latitude) AND NOT isnan(longitude)
"""

RESOLVED_OFFICERS = f"""
SELECT officer_id,
       {_first_non_null_sql("officer_name", "crime_id")} AS officer_name,
       {_first_non_null_sql("badge_number", "crime_id")} AS badge_number
FROM police_records WHERE officer_id IS NOT NULL GROUP BY officer_id
"""

RESOLVED_JUDGES = f"WITH {JUDGES} SELECT * FROM judges"

RESOLVED_VICTIMS = f"WITH {VICTIMS} SELECT * FROM victims"

RESOLVED_DEFENDANTS = f"WITH {DEFENDANTS} SELECT * FROM defendants"

# The rows, columns, null cells and true flags of all thirteen tables.
TABLE_TOTALS = f"""
SELECT 'fact_crime_case' AS table_name, count(*) AS row_count, 24 AS column_count,
       17 * count(*) - count(crime_type) - count(city) - count(latitude) - count(court_name)
           - count(judge_id) - count(officer_id) - count(victim_national_id)
           - count(sentence_type) - count(verdict) - count(defendant_national_id)
           - count(crime_date) - count(verdict_date) - count(imprisonment_start_date)
           - count(release_date) - count(release_reason) - count(days_served)
           - count(is_duration_invalid_flag) AS null_cells,
       count(*) FILTER (is_missing_location_flag) + count(*) FILTER (is_missing_verdict_flag)
           + count(*) FILTER (has_corrections_record_flag)
           + count(*) FILTER (is_still_incarcerated_flag)
           + count(*) FILTER (is_duration_invalid_flag) AS true_flags
FROM ({FACT_VALUES})
UNION ALL SELECT 'dim_date', count(*), 7, 0, 0 FROM ({CALENDAR})
UNION ALL SELECT 'dim_city', count(*), 3, count(*) - count(country_name), 0 FROM ({CITIES})
UNION ALL SELECT 'dim_geolocation', count(*), 3, 0, 0 FROM ({COORDINATES})
UNION ALL
SELECT 'dim_officer', count(*), 4, 2 * count(*) - count(officer_name) - count(badge_number), 0
FROM ({RESOLVED_OFFICERS})
UNION ALL
SELECT 'dim_judge', count(*), 5,
       3 * count(*) - count(judge_name) - count(judge_gender) - count(judge_years_of_experience), 0
FROM ({RESOLVED_JUDGES})
UNION ALL
SELECT 'dim_victim', count(*), 8,
       5 * count(*) - count(victim_full_name) - count(victim_date_of_birth) - count(victim_age)
           - count(victim_gender) - count(victim_nationality),
       count(*) FILTER (victim_is_age_corrected_flag)
FROM ({RESOLVED_VICTIMS})
UNION ALL
SELECT 'dim_defendant', count(*), 7,
       3 * count(*) - count(record_id) - count(defendant_full_name) - count(defendant_age),
       count(*) FILTER (is_cross_imputed_flag) + count(*) FILTER (defendant_is_age_corrected_flag)
FROM ({RESOLVED_DEFENDANTS})
UNION ALL
SELECT dimension, count(value), 2, 0, 0
FROM (VALUES ('dim_crime_type'), ('dim_court'), ('dim_sentence_type'), ('dim_verdict_type'),
             ('dim_release_reason')) lists(dimension)
LEFT JOIN ({VALUE_LISTS}) USING (dimension) GROUP BY dimension
"""

# Without any case, no table is written.
WRITTEN_TOTALS = f"SELECT * FROM ({TABLE_TOTALS}) WHERE EXISTS ({CASE_SPINE})"

KEY_CHECK = f"""
SELECT table_name, row_count, row_count AS distinct_keys, 0::BIGINT AS dangling_keys
FROM ({WRITTEN_TOTALS})
"""

BROKEN_LINKS = """
WITH first_rows AS (
    SELECT case_id, defendant_national_id AS defendant FROM court_records
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY ingested_at) = 1
)
SELECT 'crime_without_case' AS problem, crime_id AS own_id, NULL::VARCHAR AS linked_id
FROM police_records ANTI JOIN court_records ON crime_id = linked_crime_id
UNION SELECT 'case_without_crime', case_id, linked_crime_id
FROM court_records ANTI JOIN police_records ON crime_id = linked_crime_id
UNION SELECT 'record_without_case', record_id, linked_case_id
FROM corrections_records ANTI JOIN court_records ON case_id = linked_case_id
UNION SELECT 'defendant_mismatch', record_id, linked_case_id
FROM corrections_records JOIN first_rows ON case_id = linked_case_id
WHERE (defendant_national_id = defendant) IS NOT TRUE
"""

SPINE_FANOUT = f"""
WITH {CASES}
SELECT crime_id,
       (SELECT count(*) FROM police_records p WHERE p.crime_id = cases.crime_id) AS police_rows,
       (SELECT count(*) FROM court_records WHERE linked_crime_id = cases.crime_id) AS court_rows,
       count(DISTINCT case_id) AS distinct_case_ids,
       count(*) AS spine_rows,
       count(*) - count(DISTINCT (case_id, record_id)) AS surplus_rows
FROM cases GROUP BY crime_id HAVING count(*) > 1
"""

SHARED_NATIONAL_IDS = """
SELECT role, national_id, count(*) AS row_count,
       count(DISTINCT full_name) AS distinct_names, count(DISTINCT born) AS distinct_birth_dates
FROM (
    SELECT 'victim', victim_national_id, victim_full_name, victim_date_of_birth FROM police_records
    UNION ALL
    SELECT 'defendant', defendant_national_id, defendant_name, defendant_date_of_birth
    FROM court_records
) people(role, national_id, full_name, born)
WHERE national_id IS NOT NULL
GROUP BY role, national_id HAVING distinct_names > 1 OR distinct_birth_dates > 1
"""
