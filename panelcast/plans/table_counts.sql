-- Stored row counts of the catalog and observation tables.
SELECT 'series_catalog' AS table_name, count(*)::BIGINT AS n FROM series_catalog
UNION ALL SELECT 'macro_observations', count(*) FROM macro_observations
