"""Reference DuckDB SQL for the feed jobs. The tests compare its results with the job output."""

from casework.reports.duckdb_sql import rounded_sql
from casework.streaming.feeds import CRIME_TYPES, RELEASE_REASONS, VERDICTS
from casework.warehouse.duckdb_sql import age_sql


def _raw_field_sql(path: str) -> str:
    return f"(message ->> '$.{path}')"


def _text_field_sql(path: str) -> str:
    return f"nullif(trim({_raw_field_sql(path)}, ' '), '')"


def _text_fields_sql(*paths: str, prefix: str = "") -> str:
    return ", ".join(
        f"{_text_field_sql(path)} AS {prefix}{path.split('.')[-1]}" for path in paths
    )


def _number(path: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    is_number = f"json_type(message, '$.{path}') IN ({json_types})"
    return (
        f"CASE WHEN {is_number} THEN try_cast({_raw_field_sql(path)} AS {sql_type}) END"
    )


def _parse_timestamp_sql(text_expr: str, *formats: str) -> str:
    """Build SQL that parses a timestamp, accepting a format only if the text round-trips."""
    parse_attempts = [(f"try_strptime({text_expr}, '{fmt}')", fmt) for fmt in formats]
    branches = [
        f"WHEN lower(strftime({parsed}, '{fmt}')) = lower({text_expr}) AND year({parsed}) > 0 THEN {parsed}"
        for parsed, fmt in parse_attempts
    ]
    return f"CASE {' '.join(branches)} END"


def _national_id_sql(path: str) -> str:
    digit_mask = f"regexp_replace(upper({_text_field_sql(path)}), '[0-9]', '9', 'g')"
    valid_masks = (
        "'999999999', 'ID-99999-9999', '999-999-999', '9999 99999', 'NID999999999'"
    )
    digits = f"regexp_replace({_raw_field_sql(path)}, '[^0-9]', '', 'g')"
    return f"CASE WHEN {digit_mask} IN ({valid_masks}) THEN {digits} END"


def _invalid_id_sql(column: str, prefix: str) -> str:
    return f"regexp_full_match({column}, '{prefix}-[0-9A-F]{{32}}') IS NOT TRUE"


# DuckDB cannot parse a decimal comma or a time without seconds.
_INGESTED_AT_TEXT = rf"""regexp_replace(
    replace({_text_field_sql("_ingested_at")}, ',', '.'), '(T[0-9]+:[0-9]+)([Z+-])', '\1:00\2')"""
_INGESTED_AT = f"""
    CASE WHEN regexp_matches({_INGESTED_AT_TEXT}, 'T.*(Z|[+-][0-9:]+)$')
         THEN make_timestamp(epoch_us(try_cast({_INGESTED_AT_TEXT} AS TIMESTAMPTZ))) END"""

_COLUMNS = {
    "police": f"""
        {_text_fields_sql("crime_id")}, line_id, {_text_fields_sql("source_system", "crime_type")},
        {_parse_timestamp_sql(_raw_field_sql("crime_date"), "%Y-%m-%dT%H:%M:%S")} AS crime_timestamp,
        crime_timestamp::DATE AS event_date, {_text_fields_sql("location.country")},
        coalesce({_text_field_sql("location.city")}, 'Unknown') AS city,
        {_number("location.latitude", "DOUBLE")} AS latitude,
        {_number("location.longitude", "DOUBLE")} AS longitude,
        {_text_fields_sql("arresting_officer.officer_id", "arresting_officer.officer_name")},
        {_text_fields_sql("arresting_officer.badge_number")},
        {_national_id_sql("victim.national_id")} AS victim_national_id,
        {_text_field_sql("victim.full_name")} AS victim_full_name,
        {_parse_timestamp_sql(_raw_field_sql("victim.date_of_birth"), "%Y-%m-%d")}::DATE AS victim_date_of_birth,
        {_number("victim.age", "INT")} AS victim_age,
        {_text_fields_sql("victim.gender", "victim.nationality", prefix="victim_")}, {_text_fields_sql("narrative")}""",
    "court": f"""
        {_text_fields_sql("case_id")}, line_id,
        {_text_fields_sql("linked_crime_id", "crime_type", "case_status", "verdict")},
        {_parse_timestamp_sql(_text_field_sql("verdict_date"), "%m/%d/%Y", "%d-%b-%Y")}::DATE AS event_date,
        {_text_fields_sql("judge.judge_id", "judge.judge_name", "judge.judge_gender")},
        {_number("judge.years_of_experience", "INT")} AS years_of_experience,
        {_text_fields_sql("judge.court_name")}, {_number("bail_amount", "DOUBLE")} AS bail_amount,
        {_number("fine_amount", "DOUBLE")} AS fine_amount, {_text_fields_sql("sentence_type")},
        try_cast({_number("sentence_duration", "INT")}::BIGINT
            * CASE lower({_text_field_sql("sentence_unit")})
            WHEN 'year' THEN 12 WHEN 'years' THEN 12 WHEN 'month' THEN 1 WHEN 'months' THEN 1 END
            AS INT) AS sentence_duration_months,
        {_national_id_sql("defendant.national_id")} AS defendant_national_id,
        {_text_field_sql("defendant.full_name")} AS defendant_full_name,
        {_parse_timestamp_sql(_text_field_sql("defendant.date_of_birth"), "%d/%m/%Y")}::DATE AS defendant_date_of_birth,
        {_number("defendant.age", "INT")} AS defendant_age,
        {_text_fields_sql("defendant.gender", "defendant.nationality", prefix="defendant_")}""",
    "corrections": f"""
        {_text_fields_sql("record_id")}, line_id, {_text_fields_sql("linked_case_id")},
        {_national_id_sql("defendant.national_id")} AS defendant_national_id,
        {_text_field_sql("defendant.full_name")} AS defendant_full_name, {_text_fields_sql("prison_name")},
        {_parse_timestamp_sql(_text_field_sql("imprisonment_start_date"), "%d.%m.%Y", "%Y-%m-%d")}::DATE AS event_date,
        {_parse_timestamp_sql(_text_field_sql("release_date"), "%d.%m.%Y", "%Y-%m-%d")}::DATE AS release_date,
        {_text_fields_sql("release_reason")},
        if(release_date IS NULL, 'Still Imprisoned', 'Released') AS release_status""",
}

_RULES = {
    "police": {
        "crime_id_invalid": _invalid_id_sql("crime_id", "CR"),
        "crime_type_invalid": f"crime_type IS NULL OR crime_type NOT IN {CRIME_TYPES}",
        "crime_date_invalid": "crime_timestamp IS NULL",
        "victim_national_id_invalid": "victim_national_id IS NULL",
        "victim_dob_invalid": "victim_date_of_birth IS NULL",
        "age_mismatch": f"victim_age <> {age_sql('victim_date_of_birth', 'event_date')}",
    },
    "court": {
        "case_id_invalid": _invalid_id_sql("case_id", "CASE"),
        "linked_crime_id_invalid": _invalid_id_sql("linked_crime_id", "CR"),
        "case_status_invalid": "coalesce(case_status, '') NOT IN ('Closed', 'Under Appeal')",
        "defendant_id_invalid": "defendant_national_id IS NULL",
        "negative_bail": "bail_amount < 0",
        "negative_fine": "fine_amount < 0",
        "verdict_date_invalid": "event_date IS NULL",
        "age_mismatch": f"defendant_age <> {age_sql('defendant_date_of_birth', 'event_date')}",
    },
    "corrections": {
        "record_id_invalid": _invalid_id_sql("record_id", "COR"),
        "linked_case_id_invalid": _invalid_id_sql("linked_case_id", "CASE"),
        "defendant_id_invalid": "defendant_national_id IS NULL",
        "start_date_invalid": "event_date IS NULL",
        "release_date_invalid": f"{_text_field_sql('release_date')} IS NOT NULL AND release_date IS NULL",
        "release_before_start": "release_date < event_date",
    },
}


def _validation_ctes(feed: str) -> str:
    """Build CTEs from `FEED_lines` (all lines) to `FEED_checked` (readable, cleaned, flagged)."""
    flags = ", ".join(
        f"'{name}': (({rule}) IS TRUE)::INT" for name, rule in _RULES[feed].items()
    )
    failed_rules = ", ".join(
        f"if(flags.{name} = 1, '{name}', NULL)" for name in sorted(_RULES[feed])
    )
    return f"""
{feed}_lines AS MATERIALIZED (
    SELECT line_id, batch_id, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*{{') THEN payload END
               AS message
    FROM {feed}_feed
),
{feed}_clean AS MATERIALIZED (
    SELECT {_COLUMNS[feed]}, {_INGESTED_AT} AS ingested_at, batch_id, message
    FROM {feed}_lines WHERE message IS NOT NULL
),
{feed}_checked AS (
    SELECT *, nullif(concat_ws(',', {failed_rules}), '') AS failed_rules
    FROM (SELECT *, {{{flags}}} AS flags FROM {feed}_clean)
)"""


def _triage_ctes(feed: str, key: str, reference_checks: str = "") -> str:
    """Build `FEED_gold` and `FEED_triaged`, which adds a rejection `reason` to readable lines."""
    return f"""
{feed}_triaged AS (
    SELECT * EXCLUDE (refusal), coalesce(refusal, CASE
        WHEN {key} IN (SELECT {key} FROM {feed}_records)
          OR row_number() OVER (PARTITION BY {key}, refusal ORDER BY batch_id, line_id) > 1
        THEN 'duplicate' END) AS reason
    FROM (
        SELECT *, CASE WHEN failed_rules IS NOT NULL THEN 'invalid' {reference_checks} END AS refusal
        FROM {feed}_checked
    )
),
{feed}_gold AS (
    SELECT * EXCLUDE (batch_id, message, flags, failed_rules, reason)
    FROM {feed}_triaged WHERE reason IS NULL
)"""


_CRIME_REFERENCE_CHECK = (
    "WHEN linked_crime_id NOT IN (SELECT crime_id FROM known_crimes) THEN 'orphan'"
)
_CASE_REFERENCE_CHECK = """
    WHEN linked_case_id NOT IN (SELECT case_id FROM known_cases) THEN 'orphan'
    WHEN NOT EXISTS (
        FROM known_cases WHERE case_id = linked_case_id AND defendant = defendant_national_id)
    THEN 'identity_mismatch'"""

# CTEs for every stage of all three feeds, for use in a WITH clause.
FEED_STAGES = f"""
{", ".join(map(_validation_ctes, _RULES))},
{_triage_ctes("police", "crime_id")},
known_crimes AS (SELECT crime_id FROM police_records UNION SELECT crime_id FROM police_gold),
{_triage_ctes("court", "case_id", _CRIME_REFERENCE_CHECK)},
known_cases AS (
    SELECT case_id, first(defendant_national_id ORDER BY ingested_at) AS defendant
    FROM court_records GROUP BY case_id
    UNION ALL SELECT case_id, defendant_national_id FROM court_gold
),
{_triage_ctes("corrections", "record_id", _CASE_REFERENCE_CHECK)}
"""


def _rule_flags_sql(feed: str, key: str) -> str:
    return f"""
WITH {_validation_ctes(feed)}
SELECT line_id, {key}, coalesce(event_date, ingested_at::DATE) AS event_date, flags.*,
       {" + ".join(f"flags.{name}" for name in _RULES[feed])} AS blocking_issue_count
FROM {feed}_checked
"""


def _union_all_sql(selects) -> str:
    return "\nUNION ALL ".join(selects)


POLICE_RULE_FLAGS = _rule_flags_sql("police", "crime_id")
COURT_RULE_FLAGS = _rule_flags_sql("court", "case_id")
CORRECTIONS_RULE_FLAGS = _rule_flags_sql("corrections", "record_id")

POLICE_GOLD = f"WITH {FEED_STAGES} SELECT * FROM police_gold"
COURT_GOLD = f"WITH {FEED_STAGES} SELECT * FROM court_gold"
CORRECTIONS_GOLD = f"WITH {FEED_STAGES} SELECT * FROM corrections_gold"

_RULE_COUNTS = _union_all_sql(
    f"SELECT '{feed}', '{rule}', count(*), count(*) FILTER (flags.{rule} = 1) FROM {feed}_checked"
    for feed, rules in _RULES.items()
    for rule in rules
)
RULE_SUMMARY = f"""
WITH {FEED_STAGES}
SELECT *, {rounded_sql("100 * failed_lines", "checked_lines")} AS failed_pct
FROM ({_RULE_COUNTS}) counts(feed, rule, checked_lines, failed_lines)
"""

_OUTCOMES = _union_all_sql(
    f"""SELECT '{feed}' AS feed, line_id, l.batch_id,
               if(l.message IS NULL, 'unreadable', reason) AS reason, failed_rules, payload
        FROM {feed}_lines l LEFT JOIN {feed}_triaged USING (line_id)"""
    for feed in _RULES
)
QUARANTINE = f"WITH {FEED_STAGES} SELECT * FROM ({_OUTCOMES}) WHERE reason IS NOT NULL"

BATCH_AUDIT = f"""
WITH {FEED_STAGES}
SELECT feed, batch_id, count(*) AS total_lines,
       count(*) FILTER (reason = 'unreadable') AS unreadable_lines,
       count(*) FILTER (reason = 'invalid') AS invalid_lines,
       count(*) FILTER (reason = 'orphan') AS orphan_lines,
       count(*) FILTER (reason = 'identity_mismatch') AS mismatch_lines,
       count(*) FILTER (reason = 'duplicate') AS duplicate_lines,
       count(*) - count(reason) AS added_lines,
       sum(added_lines) OVER (PARTITION BY feed ORDER BY batch_id)::BIGINT AS added_so_far
FROM ({_OUTCOMES}) GROUP BY feed, batch_id
"""

NATIONAL_IDS = f"WITH {FEED_STAGES}" + _union_all_sql(
    f"""SELECT '{feed}' AS feed, line_id, {_raw_field_sql(f"{role}.national_id")} AS raw_id,
               {role}_national_id AS national_id
        FROM {feed}_clean"""
    for feed, role in zip(_RULES, ("victim", "defendant", "defendant"))
)

UNLISTED_VALUES = f"""
WITH {FEED_STAGES}
SELECT *, count(*) AS line_count FROM (
    SELECT 'court', 'verdict', verdict FROM court_clean WHERE verdict NOT IN {VERDICTS}
    UNION ALL
    SELECT 'court', 'crime_type', crime_type FROM court_clean WHERE crime_type NOT IN {CRIME_TYPES}
    UNION ALL
    SELECT 'corrections', 'release_reason', release_reason
    FROM corrections_clean WHERE release_reason NOT IN {RELEASE_REASONS}
) strays(feed, field, value)
GROUP BY ALL
"""

_LAGS = _union_all_sql(
    f"""SELECT '{feed}' AS feed, sent.batch_id,
               (floor(epoch(arrived_at)) - floor(epoch(ingested_at)))::BIGINT AS lag
        FROM {feed}_feed sent LEFT JOIN {feed}_clean USING (line_id)"""
    for feed in _RULES
)
DELIVERY_LAG = f"""
WITH {FEED_STAGES}
SELECT feed, batch_id, count(*) AS total_lines, count(lag) AS stamped_lines,
       count(*) FILTER (lag > 7 * 24 * 3600) AS late_lines, avg(lag) AS avg_lag_seconds,
       max(lag) AS max_lag_seconds
FROM ({_LAGS}) GROUP BY feed, batch_id
"""

LATE_PARENT_OUTCOMES = f"""
WITH {FEED_STAGES},
arrivals AS (
    SELECT crime_id, min(batch_id) AS crime_batch FROM police_checked
    WHERE failed_rules IS NULL GROUP BY crime_id
)
SELECT line_id, batch_id, case_id, linked_crime_id,
       CASE WHEN linked_crime_id IN (SELECT crime_id FROM police_records) THEN 'on_time'
            WHEN crime_batch <= batch_id THEN 'on_time'
            WHEN crime_batch > batch_id THEN 'recovered' ELSE 'orphan' END AS outcome,
       CASE WHEN linked_crime_id IN (SELECT crime_id FROM police_records) THEN batch_id
            WHEN crime_batch <= batch_id THEN batch_id ELSE crime_batch END AS admitted_batch_id
FROM court_checked LEFT JOIN arrivals ON crime_id = linked_crime_id
WHERE failed_rules IS NULL
"""

LATE_CASE_OUTCOMES = f"""
WITH {FEED_STAGES},
first_cases AS (
    SELECT case_id, first(arrival ORDER BY place) AS arrival,
           first(defendant_national_id ORDER BY place) AS defendant
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY case_id ORDER BY arrival NULLS FIRST, stamp, batch_id, line_id) AS place
        FROM (
            SELECT case_id, defendant_national_id, NULL AS arrival, ingested_at AS stamp,
                   NULL AS batch_id, NULL AS line_id
            FROM court_records
            UNION ALL
            SELECT c.case_id, defendant_national_id, admitted_batch_id, NULL, c.batch_id, line_id
            FROM ({LATE_PARENT_OUTCOMES}) JOIN court_checked c USING (line_id)
            WHERE outcome <> 'orphan'
        )
    )
    GROUP BY case_id
)
SELECT line_id, batch_id, record_id, linked_case_id,
       CASE WHEN case_id IS NULL THEN 'orphan'
            WHEN defendant IS DISTINCT FROM defendant_national_id THEN 'identity_mismatch'
            WHEN arrival > batch_id THEN 'recovered' ELSE 'on_time' END AS outcome,
       CASE outcome WHEN 'on_time' THEN batch_id WHEN 'recovered' THEN arrival END
           AS admitted_batch_id
FROM corrections_checked LEFT JOIN first_cases ON case_id = linked_case_id
WHERE failed_rules IS NULL
"""

_GOLD_ROW_COUNTS = _union_all_sql(
    f"SELECT '{feed}', (SELECT count(*) FROM {feed}_records), (SELECT count(*) FROM {feed}_gold)"
    for feed in _RULES
)
GOLD_GROWTH = f"""
WITH {FEED_STAGES}, sizes(feed, stored, added) AS ({_GOLD_ROW_COUNTS})
SELECT 'delivery' AS check_name, feed, stored AS rows_before, stored + added AS rows_after,
       added AS growth, max(added) OVER () > 0 AS healthy
FROM sizes
UNION ALL SELECT 'idle', feed, stored + added, stored + added, 0, false FROM sizes
"""

LIVE_COUNTS = f"""
WITH {_validation_ctes("police")}
SELECT event_date, country, city, crime_type, count(DISTINCT crime_id) AS crime_count
FROM police_checked WHERE failed_rules IS NULL GROUP BY ALL
"""

LATEST_CASES = f"""
WITH {_validation_ctes("court")},
candidates AS (
    SELECT case_id, linked_crime_id, case_status, verdict, verdict_date, defendant_national_id,
           make_timestamp(epoch_us(ingested_at)) AS ingested_at, 'kept' AS action, NULL AS line_id
    FROM court_records
    UNION ALL
    SELECT case_id, linked_crime_id, case_status, verdict, event_date, defendant_national_id,
           ingested_at, if(case_id IN (SELECT case_id FROM court_records), 'updated', 'inserted'),
           line_id
    FROM court_checked WHERE failed_rules IS NULL AND ingested_at IS NOT NULL
)
SELECT * EXCLUDE (line_id) FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY case_id ORDER BY ingested_at DESC, line_id DESC NULLS FIRST) = 1
"""


def _raw_fields_sql(*fields: str, of: str = "") -> str:
    """Build SQL that selects raw fields, each given as a name with an optional numeric type."""
    columns = []
    for name, _, sql_type in (field.partition(" ") for field in fields):
        path = f"{of}.{name}" if of else name
        columns.append(
            f"{name}: {_number(path, sql_type) if sql_type else _raw_field_sql(path)}"
        )
    if not of:
        return ", ".join(columns)
    return f"{of}: if(json_type(message, '$.{of}') = 'OBJECT', {{{', '.join(columns)}}}, NULL)"


def _bronze_sql(feed: str, *columns: str) -> str:
    return f"""
WITH {_validation_ctes(feed)}
SELECT line_id, {", ".join(columns)}, {_raw_fields_sql("_ingested_at")},
       ingested_at::DATE AS ingestion_date
FROM {feed}_clean
"""


_PERSON_FIELDS = (
    "national_id",
    "full_name",
    "date_of_birth",
    "age INT",
    "gender",
    "nationality",
)
_JUDGE_FIELDS = (
    "judge_id",
    "judge_name",
    "judge_gender",
    "years_of_experience INT",
    "court_name",
)

POLICE_BRONZE = _bronze_sql(
    "police",
    _raw_fields_sql("source_system", "crime_id", "crime_type", "crime_date"),
    _raw_fields_sql(
        "country", "city", "latitude DOUBLE", "longitude DOUBLE", of="location"
    ),
    _raw_fields_sql(
        "officer_id", "officer_name", "badge_number", of="arresting_officer"
    ),
    _raw_fields_sql(*_PERSON_FIELDS, of="victim"),
    _raw_fields_sql("narrative", "_data_quality_flag"),
)

COURT_BRONZE = _bronze_sql(
    "court",
    _raw_fields_sql(
        "source_system", "case_id", "linked_crime_id", "crime_type", "case_status"
    ),
    _raw_fields_sql("verdict", "verdict_date"),
    _raw_fields_sql(*_JUDGE_FIELDS, of="judge"),
    _raw_fields_sql("bail_amount DOUBLE", "fine_amount DOUBLE"),
    _raw_fields_sql("sentence_type", "sentence_duration INT", "sentence_unit"),
    _raw_fields_sql(*_PERSON_FIELDS, of="defendant"),
)

CORRECTIONS_BRONZE = _bronze_sql(
    "corrections",
    _raw_fields_sql("source_system", "record_id", "linked_case_id"),
    _raw_fields_sql("national_id", "full_name", of="defendant"),
    _raw_fields_sql(
        "prison_name", "imprisonment_start_date", "release_date", "release_reason"
    ),
)
