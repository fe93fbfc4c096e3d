-- Every month of a panel crossed with every series of it.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
),
bounds AS (
  SELECT panel, date_trunc('month', min(date))::DATE AS min_month, date_trunc('month', max(date))::DATE AS max_month
  FROM obs GROUP BY panel
),
spine AS (
  SELECT panel, unnest(generate_series(min_month, max_month, INTERVAL 1 MONTH))::DATE AS month FROM bounds
),
grid AS (
  SELECT s.panel, sp.month, s.series_id
  FROM (SELECT DISTINCT panel, series_id FROM obs) s JOIN spine sp ON sp.panel = s.panel
)
SELECT panel, month, series_id FROM grid
