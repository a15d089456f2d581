"""The corpus queries that SQL can state, in plain DuckDB SQL. The tests compare the two."""

from casework.llm.quality_rules import IQR_MULTIPLIER, MIN_GROUP_DOCUMENTS, SIGNALS
from casework.llm.sketch import BUCKET_GROWTH_FACTOR

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""

CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_row, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
runs AS (
    SELECT text_row, is_item, id, n_words, place,
           list(word) OVER (PARTITION BY text_row ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (
        SELECT text_row, is_item, id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM texts
    )
),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)),
openings AS (
    SELECT text_row, place, run[:size] AS run FROM (
        SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size
        FROM runs WHERE NOT is_item
    )
),
hits AS (
    SELECT text_row, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT text_row, item_id, unnest(range(place, place + len(run))) AS word
        FROM openings JOIN windows USING (run)
    )
    GROUP BY text_row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_row) WHERE NOT is_item
"""

_SIGNAL_VALUES = " UNION ALL ".join(
    f"""SELECT text_row, lang, source, base_failed, {place} AS place, '{signal.name}' AS signal,
               {signal.numerator} / nullif({signal.denominator}, 0) AS value,
               {signal.min_range}::DOUBLE AS min_range, {signal.is_two_sided} AS is_two_sided
        FROM measured"""
    for place, signal in enumerate(SIGNALS)
)


def _quartiles_sql(scope: str, min_group: int = MIN_GROUP_DOCUMENTS) -> str:
    over = f"FILTER (NOT base_failed) OVER ({scope})"
    return f"""if(count(*) {over} >= {min_group},
                  quantile_disc(sketched, [0.25, 0.75]) {over}, NULL)"""


RULE_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_row, doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT text_row, place,
           list(word) OVER (PARTITION BY text_row ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT text_row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeats AS (
    SELECT text_row, count(DISTINCT word) AS repeated FROM (
        SELECT text_row, unnest(range(place, place + 8)) AS word FROM (
            FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY text_row, run) > 1
        )
    )
    GROUP BY text_row
),
measured AS MATERIALIZED (
    SELECT text_row, doc_id, lang, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (text_row)
),
fenced AS (
    SELECT *, coalesce({_quartiles_sql("PARTITION BY signal, lang, source")},
                       {_quartiles_sql("PARTITION BY signal, lang")},
                       {_quartiles_sql("PARTITION BY signal", min_group=1)}) AS quartiles
    FROM (
        SELECT *, coalesce(pow({BUCKET_GROWTH_FACTOR}e0, ceil(ln(nullif(value, 0)) / ln({BUCKET_GROWTH_FACTOR}e0))), 0)
                  * (2 / ({BUCKET_GROWTH_FACTOR}e0 + 1)) AS sketched
        FROM ({_SIGNAL_VALUES})
    )
),
failures AS (
    SELECT text_row, string_agg(signal, ',' ORDER BY place) AS failed
    FROM (
        SELECT *, {IQR_MULTIPLIER} * greatest(quartiles[2] - quartiles[1], min_range) AS reach
        FROM fenced
    )
    WHERE value > quartiles[2] + reach OR is_two_sided AND value < quartiles[1] - reach
    GROUP BY text_row
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed IS NULL AS kept, coalesce(failed, '') AS failed_signals
FROM measured LEFT JOIN failures USING (text_row)
"""
