-- Series with at least one row per panel.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
)
SELECT DISTINCT panel, series_id FROM obs
