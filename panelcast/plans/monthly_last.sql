-- Value on the last observed date of each series-month.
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
monthly AS (SELECT panel, series_id, month, value FROM ranked WHERE rn = 1)
SELECT panel, series_id, month, value FROM monthly
