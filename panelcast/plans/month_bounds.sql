-- First and last month of each panel over all rows.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
),
bounds AS (
  SELECT panel, date_trunc('month', min(date))::DATE AS min_month, date_trunc('month', max(date))::DATE AS max_month
  FROM obs GROUP BY panel
)
SELECT panel, min_month, max_month FROM bounds
