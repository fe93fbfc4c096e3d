-- Monthly values on the grid, no carry.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
),
ranked AS (
  SELECT panel, series_id, date_trunc('month', date)::DATE AS month, value,
         row_number() OVER (PARTITION BY panel, series_id, date_trunc('month', date)
                            ORDER BY date DESC, created_at DESC, value IS NULL, value DESC) AS rn
  FROM obs
),
monthly AS (SELECT panel, series_id, month, value FROM ranked WHERE rn = 1),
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
SELECT g.panel, g.month, g.series_id, m.value FROM grid g LEFT JOIN monthly m ON m.panel = g.panel AND m.series_id = g.series_id AND m.month = g.month
