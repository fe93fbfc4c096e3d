-- Every unbroken run of recession months, with the change in unemployment and output and the curve's warning.
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM macro_observations
),
monthly AS (
  SELECT panel, series_id, date_trunc('month', date)::DATE AS month, value
  FROM obs
  QUALIFY row_number() OVER (PARTITION BY panel, series_id, date_trunc('month', date)
                             ORDER BY date DESC, created_at DESC, value IS NULL, value DESC) = 1
),
wide AS (
  SELECT panel, month,
    max(value) FILTER (WHERE series_id = 'DGS10') - max(value) FILTER (WHERE series_id = 'DGS2') AS spread,
    max(value) FILTER (WHERE series_id = 'UNRATE') AS unrate,
    max(value) FILTER (WHERE series_id = 'INDPRO') AS indpro,
    coalesce(round_even(max(value) FILTER (WHERE series_id = 'USREC'), 0) = 1, false) AS recession
  FROM monthly GROUP BY panel, month
),
numbered AS (
  SELECT *, month - to_months(row_number() OVER (PARTITION BY panel ORDER BY month)::INT) AS run
  FROM wide WHERE recession
),
runs AS (
  SELECT panel, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS n_months
  FROM numbered GROUP BY panel, run
)
SELECT r.panel, r.start_month, r.end_month, r.n_months,
  b.unrate - a.unrate AS unrate_change,
  (b.indpro / nullif(a.indpro, 0) - 1) * 100 AS indpro_change,
  (SELECT max(date_diff('month', w.month, r.start_month)) FROM wide w
   WHERE w.panel = r.panel AND w.spread < 0 AND w.month < r.start_month
     AND w.month >= r.start_month - INTERVAL 24 MONTH)::INT AS inversion_lead
FROM runs r
JOIN wide a ON a.panel = r.panel AND a.month = r.start_month
JOIN wide b ON b.panel = r.panel AND b.month = r.end_month
