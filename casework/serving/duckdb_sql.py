"""DuckDB reference queries for the export audits. Tests compare their results with Spark's."""

from casework.warehouse.duckdb_sql import FACT_VALUES, TABLE_TOTALS, WRITTEN_TOTALS

CSV_CONTROL_TOTALS = WRITTEN_TOTALS

LOAD_AUDIT = f"""
SELECT table_name, if(row_count > 0, 'loaded', 'skipped') AS status, row_count,
       CASE table_name
            WHEN 'dim_city' THEN null_cells
            WHEN 'fact_crime_case'
            THEN (SELECT count(*) - count(is_duration_invalid_flag) FROM ({FACT_VALUES}))
            ELSE 0 END AS defaulted_cells
FROM ({TABLE_TOTALS})
UNION ALL
SELECT unnest(['ml_metrics', 'ml_cluster_predictions', 'ml_verdict_predictions',
               'ml_per_class_metrics', 'ml_feature_importance', 'ml_cluster_profile',
               'ml_confusion_matrix']), 'skipped', 0, 0
"""

SERVED_MEASURES = """
SELECT crime_id, case_id, coalesce(p.crime_type, c.crime_type) AS crime_type, sentence_type,
       if(isfinite(bail_amount), bail_amount, NULL) AS bail_amount,
       if(isfinite(fine_amount), fine_amount, NULL) AS fine_amount,
       try_cast(sentence_duration::BIGINT * CASE
           WHEN lower(trim(sentence_unit, ' ')) IN ('year', 'years') THEN 12
           WHEN lower(trim(sentence_unit, ' ')) IN ('month', 'months') THEN 1
       END AS INT) AS sentence_duration_months,
       if(release_date >= imprisonment_start_date, release_date - imprisonment_start_date, NULL)
           AS days_served
FROM police_records p
JOIN court_records c ON crime_id = linked_crime_id
LEFT JOIN corrections_records ON linked_case_id = case_id
"""
