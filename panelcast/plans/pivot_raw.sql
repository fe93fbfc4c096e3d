-- Raw dates pivoted to one column per extract series.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
),
latest AS (
  SELECT panel, series_id, date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id, date ORDER BY created_at DESC, value IS NULL, value DESC) AS rn
    FROM obs WHERE series_id IN ('DGS10', 'DGS2', 'FEDFUNDS', 'CPIAUCSL', 'UNRATE', 'GDPC1')) WHERE rn = 1
),
piv AS (
  SELECT panel, date,
    max(value) FILTER (WHERE series_id = 'CPIAUCSL') AS CPIAUCSL,
    max(value) FILTER (WHERE series_id = 'DGS10') AS DGS10,
    max(value) FILTER (WHERE series_id = 'DGS2') AS DGS2,
    max(value) FILTER (WHERE series_id = 'FEDFUNDS') AS FEDFUNDS,
    max(value) FILTER (WHERE series_id = 'GDPC1') AS GDPC1,
    max(value) FILTER (WHERE series_id = 'UNRATE') AS UNRATE
  FROM latest GROUP BY panel, date
)
SELECT * FROM piv
