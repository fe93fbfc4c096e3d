-- Rows dated inside the default bounds.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
)
SELECT panel, series_id, date, value, created_at FROM obs WHERE date BETWEEN DATE '1945-01-01' AND DATE '2026-11-30'
