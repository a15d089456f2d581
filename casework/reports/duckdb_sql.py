"""What the reports return, stated in plain DuckDB SQL. The tests compare the two."""

from casework.warehouse.duckdb_sql import (
    CASES,
    DEFENDANTS,
    JUDGES,
    MEASURED_CASES,
    VICTIMS,
)


def rounded_sql(numerator: str, denominator: str, digits: int = 2) -> str:
    """A quotient of whole numbers, with halves rounded away from zero in exact arithmetic."""
    top = f"({numerator})"
    bottom = f"nullif({denominator}, 0)"
    scale = 10**digits
    units = f"(2 * {scale} * abs{top} + {bottom}) // (2 * {bottom})"
    return f"(sign{top} * ({units}))::DOUBLE / {scale}"


def mean_sql(value: str, digits: int = 2) -> str:
    """The rounded mean of whole numbers."""
    return rounded_sql(f"sum({value})", f"count({value})", digits)


# `facts` are all cases; `shown` are those that the dashboard covers.
_BASE_CTES = f"""
WITH {MEASURED_CASES},
facts AS (
    SELECT *, year(crime_date)::INT AS year, month(crime_date)::INT AS month,
           verdict_date - crime_date AS delay,
           CASE WHEN verdict_date >= crime_date THEN verdict_date - crime_date END AS valid_delay
    FROM measured
),
shown AS (
    SELECT * FROM facts
    WHERE crime_date IS NOT NULL AND crime_type IS NOT NULL
      AND city IS NOT NULL AND country IS NOT NULL
)"""

_SHARE = rounded_sql("100 * count(*)", "sum(count(*)) OVER ()")
_IMPRISONMENT_RATE = rounded_sql("100 * count(imprisonment_start_date)", "count(*)")

HEADLINE_METRICS = f"""{_BASE_CTES},
months AS (SELECT year, month, count(*) AS n FROM facts WHERE year IS NOT NULL GROUP BY ALL),
peak AS (SELECT * FROM months ORDER BY n DESC, year, month LIMIT 1)
SELECT count(*) AS total_cases, count(DISTINCT crime_type) AS crime_types,
       (SELECT {mean_sql("n")} FROM months) AS avg_monthly_cases,
       (SELECT year FROM peak) AS peak_year, (SELECT month FROM peak) AS peak_month,
       (SELECT n FROM peak) AS peak_cases,
       count(imprisonment_start_date) AS imprisoned_cases,
       count(imprisonment_start_date) FILTER (release_date IS NULL) AS active_imprisonment_cases,
       {mean_sql("days_served")} AS avg_days_in_prison
FROM facts
"""

FILTER_OPTIONS = f"""{_BASE_CTES},
choices AS (
    SELECT 'year' AS list_name, year::VARCHAR AS value, year AS number FROM facts
    UNION SELECT 'month', monthname(crime_date), month FROM shown
    UNION SELECT 'crime_type', crime_type, 0 FROM facts
    UNION SELECT 'city', city, 0 FROM facts
    UNION SELECT 'country', country, 0 FROM facts WHERE city IS NOT NULL
)
SELECT list_name, value,
       row_number() OVER (PARTITION BY list_name ORDER BY number, value)::INT AS position
FROM choices WHERE value IS NOT NULL
"""

STAR_STATUS = f"""{_BASE_CTES}, {JUDGES}
SELECT count(*) AS total_cases, count(DISTINCT crime_type) AS crime_types,
       count(DISTINCT city) AS cities, count(DISTINCT court_name) AS courts,
       (SELECT count(DISTINCT judge_name) FROM judges) AS judges
FROM facts
"""

OVERVIEW_KPIS = f"""{_BASE_CTES},
months AS (
    SELECT year, month, count(*) AS n FROM shown
    GROUP BY ALL ORDER BY year DESC, month DESC OFFSET 1
),
peak AS (SELECT * FROM months ORDER BY n DESC, year, month LIMIT 1),
types AS (SELECT crime_type, count(*) AS n, {_SHARE} AS share FROM shown GROUP BY crime_type),
most AS (SELECT * FROM types ORDER BY n DESC, crime_type LIMIT 1),
fewest AS (SELECT * FROM types ORDER BY n, crime_type LIMIT 1)
SELECT count(*) AS total_cases, count(DISTINCT crime_type) AS crime_types,
       (SELECT coalesce(avg(n), 0) FROM months) AS avg_monthly_cases,
       (SELECT year FROM peak) AS peak_year, (SELECT month FROM peak) AS peak_month,
       (SELECT n FROM peak) AS peak_cases,
       (SELECT crime_type FROM most) AS most_common_crime,
       (SELECT share FROM most) AS most_common_share_pct,
       (SELECT crime_type FROM fewest) AS least_common_crime,
       (SELECT share FROM fewest) AS least_common_share_pct
FROM shown
"""

GEOGRAPHY_KPIS = f"""{_BASE_CTES},
pairs AS (SELECT city, country, count(*) AS n FROM shown GROUP BY ALL),
busiest AS (SELECT * FROM pairs ORDER BY n DESC, city, country LIMIT 1)
SELECT least(count(*), 10)::INT AS cities_in_view,
       (SELECT city FROM busiest) AS top_city, (SELECT country FROM busiest) AS top_country,
       max(n) AS top_city_cases, sum(n) / nullif(count(DISTINCT city), 0) AS avg_cases_per_city
FROM pairs
"""

JUDICIARY_KPIS = f"""{_BASE_CTES}
SELECT count(verdict) AS adjudicated_cases,
       coalesce(100 * count(*) FILTER (verdict LIKE 'Guilty%')
           / nullif(count(*) FILTER (verdict LIKE 'Guilty%' OR verdict = 'Not Guilty'), 0), 0)
           AS conviction_rate_pct,
       (SELECT court_name FROM shown WHERE court_name IS NOT NULL
        GROUP BY court_name ORDER BY count(*) DESC, court_name LIMIT 1) AS busiest_court,
       sum(valid_delay) / nullif(count(valid_delay), 0) AS avg_days_to_verdict
FROM shown
"""

CORRECTIONS_KPIS = f"""{_BASE_CTES},
rates AS (SELECT crime_type, {_IMPRISONMENT_RATE} AS rate FROM shown GROUP BY crime_type),
reason AS (
    SELECT release_reason, count(*) AS n FROM shown
    WHERE release_date IS NOT NULL AND release_reason IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, release_reason LIMIT 1
)
SELECT count(imprisonment_start_date) AS imprisoned_cases,
       count(imprisonment_start_date) FILTER (release_date IS NULL) AS currently_incarcerated,
       sum(days_served) / nullif(count(days_served), 0) AS avg_days_served,
       (SELECT crime_type FROM rates ORDER BY rate DESC, crime_type LIMIT 1) AS highest_rate_type,
       (SELECT max(rate) FROM rates) AS highest_rate_pct,
       (SELECT crime_type FROM rates ORDER BY rate, crime_type LIMIT 1) AS lowest_rate_type,
       (SELECT min(rate) FROM rates) AS lowest_rate_pct,
       (SELECT release_reason FROM reason) AS top_release_reason,
       (SELECT n FROM reason) AS top_release_cases
FROM shown
"""

FILTERED_TREND = f"""{_BASE_CTES},
selected AS (
    SELECT 'all' AS selection, crime_date AS day FROM shown
    UNION ALL SELECT 'property', crime_date FROM shown
    WHERE year IN (2024, 2025) AND crime_type IN ('Theft', 'Burglary', 'Robbery')
    UNION ALL SELECT 'coast', crime_date FROM shown
    WHERE country IN ('Isenwall', 'Castrelle') AND city IN ('Port Averil', 'L''Esquerel')
    UNION ALL SELECT 'releases', release_date FROM facts
    WHERE year(release_date) IN (2023, 2024)
      AND crime_type IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
)
SELECT selection, year(day)::INT AS year, month(day)::INT AS month, count(*) AS case_count
FROM selected GROUP BY ALL
"""

MONTH_DRILLDOWN = f"""{_BASE_CTES}
SELECT year, day(crime_date)::INT AS day, month, count(*) AS crime_count
FROM shown WHERE month = (SELECT min(month) FROM shown) GROUP BY ALL
"""

CITY_TYPE_GRID = f"""{_BASE_CTES},
cities AS (
    SELECT DISTINCT city FROM (
        SELECT city FROM shown GROUP BY city, country ORDER BY count(*) DESC, city, country LIMIT 10
    )
),
types AS (
    SELECT crime_type FROM shown JOIN cities USING (city)
    GROUP BY crime_type ORDER BY count(*) DESC, crime_type LIMIT 10
),
grid AS (SELECT city, unnest((SELECT list(crime_type) FROM types)) AS crime_type FROM cities)
SELECT city AS city_name, crime_type, count(crime_id) AS crime_count
FROM grid LEFT JOIN shown USING (city, crime_type) GROUP BY ALL
"""

TOP_COURTS_BY_YEAR = f"""{_BASE_CTES},
courts AS (
    SELECT court_name, count(*) AS court_cases,
           row_number() OVER (ORDER BY count(*) DESC, court_name)::INT AS court_rank
    FROM shown WHERE court_name IS NOT NULL GROUP BY court_name
)
SELECT court_name, year(verdict_date)::INT AS year, court_rank, court_cases, count(*) AS case_count
FROM shown JOIN courts USING (court_name)
WHERE court_rank <= 10 AND verdict_date IS NOT NULL GROUP BY ALL
"""

TYPE_VERDICT_MATRIX = f"""{_BASE_CTES},
decided AS (
    SELECT crime_id, crime_type,
           CASE WHEN verdict LIKE 'Guilty%' THEN 'Guilty'
                WHEN verdict = 'Not Guilty' THEN verdict ELSE 'Unknown' END AS verdict_group
    FROM shown WHERE verdict IS NOT NULL
),
grid AS (
    SELECT DISTINCT crime_type, unnest(['Guilty', 'Not Guilty', 'Unknown']) AS verdict_group
    FROM decided
)
SELECT crime_type, verdict_group, count(crime_id) AS case_count,
       100 * count(crime_id) / sum(count(crime_id)) OVER (PARTITION BY crime_type) AS share_pct
FROM grid LEFT JOIN decided USING (crime_type, verdict_group) GROUP BY crime_type, verdict_group
"""

TYPE_RELEASE_MATRIX = f"""{_BASE_CTES},
released AS (SELECT * FROM shown WHERE release_date IS NOT NULL AND release_reason IS NOT NULL),
grid AS (
    SELECT DISTINCT crime_type,
           unnest((SELECT list(DISTINCT release_reason) FROM released)) AS release_reason
    FROM released
)
SELECT crime_type, release_reason, count(crime_id) AS released_cases,
       100 * count(crime_id) / sum(count(crime_id)) OVER (PARTITION BY crime_type) AS share_pct
FROM grid LEFT JOIN released USING (crime_type, release_reason) GROUP BY crime_type, release_reason
"""

CASES_BY_PERIOD = f"""{_BASE_CTES},
dated AS (SELECT * FROM facts WHERE crime_date IS NOT NULL)
SELECT 'day' AS level, year, month, day(crime_date)::INT AS day,
       monthname(crime_date) AS month_name, dayname(crime_date) AS day_name, count(*) AS crime_count
FROM dated GROUP BY ALL
UNION ALL SELECT 'month', year, month, NULL, monthname(min(crime_date)), NULL, count(*)
FROM dated GROUP BY year, month
UNION ALL SELECT 'year', year, NULL, NULL, NULL, NULL, count(*) FROM dated GROUP BY year
"""

CASES_BY_WEEKDAY = f"""{_BASE_CTES}
SELECT dayname(crime_date) AS day_name, isodow(crime_date)::INT AS day_order,
       count(*) AS crime_count
FROM facts WHERE crime_date IS NOT NULL GROUP BY ALL
"""

CRIME_TYPE_SHARE = f"""{_BASE_CTES}
SELECT *, printf('%.2f%%', share_pct) AS crime_share FROM (
    SELECT crime_type, count(*) AS crime_count, {_SHARE} AS share_pct
    FROM facts WHERE crime_type IS NOT NULL GROUP BY crime_type
)
"""

CRIME_TYPE_BY_YEAR = f"""{_BASE_CTES}
SELECT crime_type, year, count(*) AS total_cases
FROM facts WHERE crime_type IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

TOP_CITIES = f"""{_BASE_CTES}
SELECT city AS city_name, country AS country_name, count(*) AS crime_count,
       row_number() OVER (ORDER BY count(*) DESC, city, country)::INT AS rank
FROM facts WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY city, country ORDER BY rank LIMIT 10
"""

CITY_CRIME_TYPES = f"""{_BASE_CTES}
SELECT city AS city_name, country AS country_name, crime_type, count(*) AS crime_count
FROM facts WHERE city IS NOT NULL AND country IS NOT NULL AND crime_type IS NOT NULL GROUP BY ALL
"""

CITY_YEARLY_CASES = f"""{_BASE_CTES}
SELECT *, {rounded_sql("100 * (crime_count - previous_year_cases)", "previous_year_cases")}
          AS change_pct
FROM (
    SELECT city AS city_name, country AS country_name, year, count(*) AS crime_count,
           lag(count(*)) OVER (PARTITION BY city, country ORDER BY year) AS previous_year_cases
    FROM facts WHERE city IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
    GROUP BY city, country, year
)
"""

CITY_YOY_LEADERS = f"""
WITH changes AS (SELECT * FROM ({CITY_YEARLY_CASES}) WHERE change_pct IS NOT NULL)
SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking ORDER BY measure DESC, city_name, country_name, year)::INT AS rank,
       * EXCLUDE (ranking, measure)
FROM (
    SELECT 'rise' AS ranking, change_pct AS measure, * FROM changes
    UNION ALL SELECT 'swing', abs(change_pct), * FROM changes
)
QUALIFY rank <= 10
"""

# The exact numbers that the estimate of distinct people must come close to.
DISTINCT_PEOPLE = f"""{_BASE_CTES}
SELECT country, year, count(DISTINCT victim_national_id) AS victims,
       count(DISTINCT defendant_national_id) AS defendants
FROM facts WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY GROUPING SETS ((country, year), (country))
"""

VERDICT_SHARE = f"""{_BASE_CTES}
SELECT verdict AS verdict_type, count(*) AS case_count, {_SHARE} AS verdict_share_pct
FROM facts WHERE verdict IS NOT NULL GROUP BY verdict
"""

TYPE_VERDICT_COUNTS = f"""{_BASE_CTES}
SELECT crime_type, verdict AS verdict_type, count(*) AS case_count
FROM facts WHERE crime_type IS NOT NULL AND verdict IS NOT NULL GROUP BY ALL
"""

COURT_YEARLY_WORKLOAD = f"""{_BASE_CTES}
SELECT court_name, year(verdict_date)::INT AS year, count(*) AS case_count
FROM cases WHERE court_name IS NOT NULL AND verdict_date IS NOT NULL GROUP BY ALL
"""

SENTENCE_TYPE_COUNTS = f"""{_BASE_CTES}
SELECT sentence_type, count(*) AS case_count FROM facts WHERE sentence_type IS NOT NULL GROUP BY ALL
"""

DAYS_TO_VERDICT_BY_TYPE = f"""{_BASE_CTES}
SELECT crime_type, count(*) AS case_count, {mean_sql("delay")} AS avg_days_to_verdict,
       count(valid_delay) AS valid_case_count, {mean_sql("valid_delay")} AS valid_avg_days
FROM facts WHERE crime_type IS NOT NULL AND delay IS NOT NULL GROUP BY crime_type
"""

JUDGE_COURT_SPEED = f"""{_BASE_CTES}, {JUDGES}
SELECT judge_name, court_name, count(*) AS case_count, {mean_sql("delay")} AS avg_days_to_verdict
FROM facts JOIN judges USING (judge_id)
WHERE court_name IS NOT NULL AND delay >= 0 GROUP BY judge_name, court_name
"""

BAIL_FINE_BY_TYPE = f"""{_BASE_CTES}
SELECT crime_type, round(avg(bail), 2) AS avg_bail, round(avg(fine), 2) AS avg_fine,
       count(bail) AS bail_cases, count(fine) AS fine_cases
FROM (
    SELECT crime_type,
           CASE WHEN isfinite(bail_amount) AND bail_amount >= 0 THEN bail_amount END AS bail,
           CASE WHEN isfinite(fine_amount) AND fine_amount >= 0 THEN fine_amount END AS fine
    FROM facts WHERE crime_type IS NOT NULL
)
GROUP BY crime_type
"""

VERDICT_DELAY_PERCENTILES = f"""{_BASE_CTES}
SELECT court_name, count(*) AS case_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100]::INT AS p50_days,
       list(delay ORDER BY delay)[(count(*) * 90 + 99) // 100]::INT AS p90_days
FROM facts WHERE court_name IS NOT NULL AND delay >= 0 GROUP BY court_name
"""

IMPRISONMENT_RATE_BY_TYPE = f"""{_BASE_CTES}
SELECT crime_type, count(*) AS total_cases, count(imprisonment_start_date) AS imprisoned_cases,
       {_IMPRISONMENT_RATE} AS imprisonment_rate_pct
FROM facts WHERE crime_type IS NOT NULL GROUP BY crime_type
"""

TIME_SERVED_BY_TYPE = f"""{_BASE_CTES}
SELECT crime_type, count(*) AS sentenced_cases, {mean_sql("days_served")} AS avg_sentence_duration
FROM facts WHERE crime_type IS NOT NULL AND days_served IS NOT NULL GROUP BY crime_type
"""

RELEASE_REASON_COUNTS = f"""{_BASE_CTES}
SELECT release_reason, count(*) AS released_cases
FROM facts WHERE release_date IS NOT NULL AND release_reason IS NOT NULL GROUP BY ALL
"""

RELEASE_TREND = f"""{_BASE_CTES}
SELECT year(release_date)::INT AS year, month(release_date)::INT AS month,
       monthname(release_date) AS month_name, count(*) AS released_cases
FROM cases WHERE release_date IS NOT NULL GROUP BY ALL
"""

AGES_BY_TYPE = f"""{_BASE_CTES}, {VICTIMS}, {DEFENDANTS}
SELECT crime_type, {mean_sql("victim_age")} AS avg_victim_age,
       {mean_sql("defendant_age")} AS avg_defendant_age, count(*) AS case_count
FROM facts JOIN victims USING (victim_national_id) JOIN defendants USING (defendant_national_id)
WHERE crime_type IS NOT NULL AND victim_age IS NOT NULL AND defendant_age IS NOT NULL
GROUP BY crime_type
"""

AGES_BY_TYPE_AND_ROLE = f"""{_BASE_CTES}, {VICTIMS}, {DEFENDANTS},
aged AS (
    SELECT crime_type, victim_age, defendant_age
    FROM shown JOIN victims USING (victim_national_id) JOIN defendants USING (defendant_national_id)
)
SELECT crime_type, 'Victim' AS role, {mean_sql("victim_age", 1)} AS avg_age
FROM aged GROUP BY crime_type
UNION ALL
SELECT crime_type, 'Defendant', {mean_sql("defendant_age", 1)} FROM aged GROUP BY crime_type
"""

SENTENCE_LENGTH_BY_TYPE = f"""
WITH stays AS (
    SELECT case_id, coalesce(p.crime_type, c.crime_type) AS crime_type, imprisonment_start_date,
           try_cast(sentence_duration::BIGINT * CASE
               WHEN lower(trim(sentence_unit, ' ')) IN ('year', 'years') THEN 12
               WHEN lower(trim(sentence_unit, ' ')) IN ('month', 'months') THEN 1
           END AS INT) AS months,
           max(release_date - imprisonment_start_date)
               FILTER (release_date >= imprisonment_start_date) AS stay_days
    FROM police_records p
    JOIN court_records c ON crime_id = linked_crime_id
    LEFT JOIN corrections_records ON linked_case_id = case_id
    GROUP BY ALL
),
sentences AS (
    SELECT crime_type, months,
           if(bool_or(imprisonment_start_date IS NOT NULL AND stay_days IS NULL),
              NULL, sum(stay_days)) AS days
    FROM stays GROUP BY case_id, crime_type, months
)
SELECT crime_type, count(*) AS sentenced_cases, {mean_sql("months")} AS avg_sentence_months,
       count(days) AS ended_cases,
       100 * sum(days) / (30.4375 * sum(months) FILTER (days IS NOT NULL)) AS served_pct
FROM sentences WHERE crime_type IS NOT NULL AND months > 0 GROUP BY crime_type
"""

PRISON_POPULATION = f"""
WITH {CASES},
stays AS (
    SELECT last_day(imprisonment_start_date) AS first_month, last_day(release_date) AS last_month
    FROM cases
    WHERE imprisonment_start_date <= coalesce(release_date, imprisonment_start_date)
),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(first_month)), greatest(max(first_month), max(last_month)),
        INTERVAL 1 MONTH))) AS month_end
    FROM stays
)
SELECT year(month_end)::INT AS year, month(month_end)::INT AS month,
       (SELECT count(*) FROM stays WHERE first_month = month_end) AS admissions,
       (SELECT count(*) FROM stays WHERE last_month = month_end) AS releases,
       (SELECT count(*) FROM stays
        WHERE first_month <= month_end AND (last_month > month_end OR last_month IS NULL))
           AS held_cases
FROM months
"""


def filtered_panel_sql(panel: str, condition: str) -> str:
    """A dashboard panel's statement over only the cases that meet a condition."""
    shown = "shown AS (\n    SELECT * FROM facts\n    WHERE"
    return panel.replace(shown, f"{shown} ({condition}) AND")


def _page_kpis_sql(name: str, lists: str, years: str = "IS NOT NULL") -> str:
    panels = (OVERVIEW_KPIS, GEOGRAPHY_KPIS, JUDICIARY_KPIS, CORRECTIONS_KPIS)
    figures = [
        filtered_panel_sql(panel, f"{lists} AND year {years}") for panel in panels
    ]
    figures.append(f"""{_BASE_CTES} SELECT count(*) AS released_cases FROM facts
        WHERE {lists} AND year(release_date) {years}
          AND crime_type IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL""")
    single_rows = " POSITIONAL JOIN ".join(f"({each})" for each in figures)
    return f"SELECT '{name}' AS selection, * FROM {single_rows}"


PAGE_KPIS = " UNION ALL ".join(
    [
        _page_kpis_sql("all", "true"),
        _page_kpis_sql(
            "property",
            "crime_type IN ('Theft', 'Burglary', 'Robbery')",
            "IN (2024, 2025)",
        ),
        _page_kpis_sql(
            "coast",
            "country IN ('Isenwall', 'Castrelle') AND city IN ('Port Averil', 'L''Esquerel')",
        ),
        _page_kpis_sql("crossed", "country = 'Norvane' AND city = 'Port Averil'"),
    ]
)

_LATEST_RECORDS_CTES = """
WITH crimes AS (SELECT DISTINCT ON (crime_id) * FROM police_records ORDER BY ingested_at DESC),
trials AS (SELECT DISTINCT ON (case_id) * FROM court_records ORDER BY ingested_at DESC),
stays AS (SELECT DISTINCT ON (record_id) * FROM corrections_records ORDER BY ingested_at DESC),
convictions AS (SELECT * FROM trials WHERE verdict LIKE 'Guilty%')"""

ATTRITION_FUNNEL = f"""{_LATEST_RECORDS_CTES}
SELECT *, 100 * tried_crimes / reported_crimes AS tried_pct,
       100 * convicted_crimes / reported_crimes AS convicted_pct,
       100 * imprisoned_crimes / reported_crimes AS imprisoned_pct
FROM (
    SELECT crime_type, year(crime_date)::INT AS year, count(*) AS reported_crimes,
           count(*) FILTER (crime_id IN (SELECT linked_crime_id FROM trials)) AS tried_crimes,
           count(*) FILTER (crime_id IN (SELECT linked_crime_id FROM convictions))
               AS convicted_crimes,
           count(*) FILTER (crime_id IN (
               SELECT linked_crime_id FROM convictions JOIN stays ON case_id = linked_case_id
               WHERE imprisonment_start_date IS NOT NULL)) AS imprisoned_crimes
    FROM crimes GROUP BY 1, 2
)
"""

REOFFENDING = f"""{_LATEST_RECORDS_CTES},
releases AS (
    SELECT year(release_date)::INT AS release_year, release_reason,
           (SELECT min(crime_date) FROM convictions c JOIN crimes ON crime_id = linked_crime_id
            WHERE c.defendant_national_id = s.defendant_national_id AND case_id <> linked_case_id
              AND crime_date - release_date BETWEEN 1 AND 365) - release_date AS days
    FROM stays s
    WHERE defendant_national_id IS NOT NULL AND release_date >= imprisonment_start_date
      AND release_date + 365 <= (SELECT max(crime_date) FROM crimes)
)
SELECT release_year, release_reason, count(*) AS releases, count(days) AS reoffended,
       100 * count(days) / count(*) AS reoffended_pct, avg(days) AS avg_days_to_reoffence
FROM releases GROUP BY ALL
"""
