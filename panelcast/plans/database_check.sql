-- Table counts followed by per-series coverage.
SELECT 'series_catalog' AS table_name, NULL::VARCHAR AS panel, NULL::VARCHAR AS series_id, count(*)::BIGINT AS n,
       NULL::DATE AS first_date, NULL::DATE AS last_date FROM series_catalog
UNION ALL SELECT 'macro_observations', NULL, NULL, count(*), NULL, NULL FROM macro_observations
UNION ALL SELECT 'macro_observations', panel, series_id, count(*), min(date), max(date)
FROM macro_observations GROUP BY panel, series_id
