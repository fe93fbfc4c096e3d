-- What becomes of every stored row when keys, the foreign key and text limits are enforced.
WITH catalog AS (
  SELECT *, coalesce(length(series_id) > 64 OR length(title) > 512, false) OR coalesce(length(frequency) > 128, false)
            OR coalesce(length(units) > 128, false) OR coalesce(length(source) > 128, false) AS too_long
  FROM series_catalog
),
graded AS (
  SELECT 'series_catalog' AS table_name, too_long, false AS orphan,
         row_number() OVER (PARTITION BY panel, series_id, too_long) AS rn
  FROM catalog
  UNION ALL
  SELECT 'macro_observations', length(o.series_id) > 64, c.panel IS NULL,
         row_number() OVER (PARTITION BY o.panel, o.series_id, o.date, length(o.series_id) > 64)
  FROM macro_observations o
  LEFT JOIN (SELECT DISTINCT panel, series_id FROM catalog WHERE NOT too_long) c
    ON c.panel = o.panel AND c.series_id = o.series_id
  UNION ALL
  SELECT 'feature_store', false, false, row_number() OVER (PARTITION BY panel, month) FROM feature_store
)
SELECT table_name,
  CASE WHEN too_long THEN 'too_long' WHEN orphan THEN 'orphan' WHEN rn > 1 THEN 'superseded' ELSE 'kept' END AS outcome,
  count(*) AS n
FROM graded GROUP BY ALL
