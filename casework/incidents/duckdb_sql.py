"""DuckDB reference queries for the exact incident analyses, used in tests to verify Spark results."""

_INCIDENTS = "incidents AS (SELECT DISTINCT * FROM police_extract)"


def _known(column: str) -> str:
    null_placeholders = "'', 'null', 'NULL', 'na', 'N/A', 'n/a', 'unknown', 'Unknown'"
    return f"CASE WHEN trim({column}, ' ') NOT IN ({null_placeholders}) THEN trim({column}, ' ') END"


CLEAN_EXTRACT = f"""
WITH {_INCIDENTS}
SELECT {_known("crime_id")} AS crime_id, {_known("crime_type")} AS crime_type,
       {_known("country")} AS country, {_known("city")} AS city, latitude, longitude, victim_age,
       {_known("victim_gender")} AS victim_gender,
       coalesce({_known("victim_nationality")}, 'Unknown') AS victim_nationality,
       coalesce({_known("narrative")}, '') AS narrative, crime_year, crime_month, crime_day,
       dayofweek(try(make_date(crime_year, crime_month, crime_day)))::INT + 1 AS day_of_week,
       coalesce(day_of_week IN (1, 7), false)::INT AS is_weekend
FROM incidents
"""

_POINTS = f"""{_INCIDENTS},
points AS (
    SELECT *, coalesce(latitude / nullif(stddev_samp(latitude) OVER (), 0), 0) AS y,
           coalesce(longitude / nullif(stddev_samp(longitude) OVER (), 0), 0) AS x,
           row_number() OVER () AS point
    FROM incidents WHERE isfinite(latitude) AND isfinite(longitude)
)"""

SCALED_INCIDENTS = f"""
WITH {_POINTS}
SELECT crime_id, latitude, longitude, y AS scaled_latitude, x AS scaled_longitude FROM points
"""

# Brute-force silhouette score over all pairs of points; only suitable for small tables.
LABELLING_SILHOUETTES = f"""
WITH {_POINTS},
labelled AS MATERIALIZED (
    SELECT point, x, y, unnest(['country', 'city', 'crime_type']) AS labelling,
           unnest([country, city, crime_type]) AS cluster
    FROM points
),
distances AS (
    SELECT labelling, p.point, p.cluster IS NOT DISTINCT FROM q.cluster AS is_own, q.cluster,
           avg((p.x - q.x) ** 2 + (p.y - q.y) ** 2) FILTER (p.point <> q.point) AS distance
    FROM labelled p JOIN labelled q USING (labelling) GROUP BY ALL
),
scores AS (
    SELECT labelling, count(*) AS clusters,
           min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM distances GROUP BY labelling, point
)
SELECT labelling, count(clusters) AS point_count, coalesce(max(clusters), 0) AS cluster_count,
       if(max(clusters) > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL)
           AS silhouette
FROM (VALUES ('country'), ('city'), ('crime_type')) names(labelling)
LEFT JOIN scores USING (labelling) GROUP BY labelling
"""

_VOCABULARY = f"""{_INCIDENTS},
documents AS MATERIALIZED (
    SELECT row_number() OVER () AS document, crime_id,
           regexp_split_to_array(lower({_known("narrative")}), '[^a-z]+') AS pieces
    FROM incidents
),
mentions AS (
    SELECT * FROM (SELECT document, unnest(pieces) AS term FROM documents)
    WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words)
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term)::INT - 1 AS term_index,
           count(*) AS term_count, count(DISTINCT document) AS document_count
    FROM mentions GROUP BY term HAVING document_count > 1 QUALIFY term_index < 3000
)"""

VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

TERM_VECTORS = f"""
WITH {_VOCABULARY},
vectors AS (
    SELECT document, list(term_index ORDER BY term_index) AS indices,
           list(times ORDER BY term_index) AS counts
    FROM (
        SELECT document, term_index, count(*)::INT AS times
        FROM mentions JOIN vocabulary USING (term) GROUP BY ALL
    )
    GROUP BY document
)
SELECT crime_id, coalesce(indices, []) AS term_indices, coalesce(counts, []) AS term_counts
FROM documents LEFT JOIN vectors USING (document)
"""
