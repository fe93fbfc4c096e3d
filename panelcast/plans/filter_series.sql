-- Rows of six core series.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
)
SELECT panel, date, series_id, value FROM obs WHERE series_id IN ('DGS10', 'DGS2', 'FEDFUNDS', 'CPIAUCSL', 'UNRATE', 'GDPC1')
