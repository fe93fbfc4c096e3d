-- Stored feature months that differ from a fresh computation.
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
),
long AS (
  SELECT g.panel, g.month, g.series_id,
         CASE WHEN g.series_id = 'GDPC1' THEN
           (SELECT m2.value FROM monthly m2
            WHERE m2.panel = g.panel AND m2.series_id = g.series_id
              AND m2.month <= g.month AND m2.month > g.month - INTERVAL 3 MONTH
            ORDER BY m2.month DESC LIMIT 1)
         ELSE m.value END AS value
  FROM grid g LEFT JOIN monthly m ON m.panel = g.panel AND m.series_id = g.series_id AND m.month = g.month
),
wide AS (
  SELECT sp.panel, sp.month,
    max(l.value) FILTER (WHERE l.series_id = 'DGS10') AS dgs10,
    max(l.value) FILTER (WHERE l.series_id = 'DGS2') AS dgs2,
    max(l.value) FILTER (WHERE l.series_id = 'TB3MS') AS tb3ms,
    max(l.value) FILTER (WHERE l.series_id = 'FEDFUNDS') AS fedfunds,
    max(l.value) FILTER (WHERE l.series_id = 'CPIAUCSL') AS cpiaucsl,
    max(l.value) FILTER (WHERE l.series_id = 'CPILFESL') AS cpilfesl,
    max(l.value) FILTER (WHERE l.series_id = 'UNRATE') AS unrate,
    max(l.value) FILTER (WHERE l.series_id = 'NROU') AS nrou,
    max(l.value) FILTER (WHERE l.series_id = 'INDPRO') AS indpro,
    max(l.value) FILTER (WHERE l.series_id = 'USREC') AS usrec,
    max(l.value) FILTER (WHERE l.series_id = 'M2SL') AS m2sl,
    max(l.value) FILTER (WHERE l.series_id = 'MORTGAGE30US') AS mortgage30us,
    max(l.value) FILTER (WHERE l.series_id = 'GDPC1') AS gdpc1,
    max(l.value) FILTER (WHERE l.series_id = 'VIXCLS') AS vixcls,
    max(l.value) FILTER (WHERE l.series_id = 'UMCSENT') AS umcsent,
    max(l.value) FILTER (WHERE l.series_id = 'PAYEMS') AS payems,
    max(l.value) FILTER (WHERE l.series_id = 'WALCL') AS walcl,
    max(l.value) FILTER (WHERE l.series_id = 'T10Y2Y') AS t10y2y
  FROM spine sp LEFT JOIN long l ON l.panel = sp.panel AND l.month = sp.month
  GROUP BY sp.panel, sp.month
),
feat AS (
  SELECT panel, month,
    (cpiaucsl / nullif(lag(cpiaucsl, 12) OVER w, 0) - 1) * 100 AS inflation_yoy,
    (cpilfesl / nullif(lag(cpilfesl, 12) OVER w, 0) - 1) * 100 AS core_inflation_yoy,
    dgs10 - dgs2 AS spread_10y_2y,
    dgs10 - tb3ms AS spread_10y_3m,
    dgs10 - (cpiaucsl / nullif(lag(cpiaucsl, 12) OVER w, 0) - 1) * 100 AS real_10y_rate,
    fedfunds - (cpiaucsl / nullif(lag(cpiaucsl, 12) OVER w, 0) - 1) * 100 AS real_fedfunds_rate,
    (indpro / nullif(lag(indpro, 12) OVER w, 0) - 1) * 100 AS industrial_production_yoy,
    CASE WHEN round_even(usrec, 0) IN (0, 1) THEN round_even(usrec, 0)::INTEGER END AS recession_regime
  FROM wide WINDOW w AS (PARTITION BY panel ORDER BY month)
),
stored AS (
  SELECT panel, month, inflation_yoy, core_inflation_yoy, spread_10y_2y, spread_10y_3m, real_10y_rate, real_fedfunds_rate, industrial_production_yoy, recession_regime, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, month ORDER BY updated_at DESC, created_at DESC,
                                 inflation_yoy IS NULL, inflation_yoy DESC, core_inflation_yoy IS NULL, core_inflation_yoy DESC, spread_10y_2y IS NULL, spread_10y_2y DESC, spread_10y_3m IS NULL, spread_10y_3m DESC, real_10y_rate IS NULL, real_10y_rate DESC, real_fedfunds_rate IS NULL, real_fedfunds_rate DESC, industrial_production_yoy IS NULL, industrial_production_yoy DESC, recession_regime IS NULL, recession_regime DESC) AS rn
    FROM feature_store) WHERE rn = 1
)
SELECT panel, month, n_diff, fresh_missing FROM (
  SELECT s.panel, s.month,
         CASE WHEN f.month IS NULL THEN 8 ELSE (CASE WHEN s.inflation_yoy IS NULL AND f.inflation_yoy IS NULL THEN 0 WHEN s.inflation_yoy IS NULL OR f.inflation_yoy IS NULL THEN 1 WHEN abs(s.inflation_yoy - f.inflation_yoy) > 1e-9 * greatest(abs(s.inflation_yoy), abs(f.inflation_yoy)) THEN 1 ELSE 0 END) + (CASE WHEN s.core_inflation_yoy IS NULL AND f.core_inflation_yoy IS NULL THEN 0 WHEN s.core_inflation_yoy IS NULL OR f.core_inflation_yoy IS NULL THEN 1 WHEN abs(s.core_inflation_yoy - f.core_inflation_yoy) > 1e-9 * greatest(abs(s.core_inflation_yoy), abs(f.core_inflation_yoy)) THEN 1 ELSE 0 END) + (CASE WHEN s.spread_10y_2y IS NULL AND f.spread_10y_2y IS NULL THEN 0 WHEN s.spread_10y_2y IS NULL OR f.spread_10y_2y IS NULL THEN 1 WHEN abs(s.spread_10y_2y - f.spread_10y_2y) > 1e-9 * greatest(abs(s.spread_10y_2y), abs(f.spread_10y_2y)) THEN 1 ELSE 0 END) + (CASE WHEN s.spread_10y_3m IS NULL AND f.spread_10y_3m IS NULL THEN 0 WHEN s.spread_10y_3m IS NULL OR f.spread_10y_3m IS NULL THEN 1 WHEN abs(s.spread_10y_3m - f.spread_10y_3m) > 1e-9 * greatest(abs(s.spread_10y_3m), abs(f.spread_10y_3m)) THEN 1 ELSE 0 END) + (CASE WHEN s.real_10y_rate IS NULL AND f.real_10y_rate IS NULL THEN 0 WHEN s.real_10y_rate IS NULL OR f.real_10y_rate IS NULL THEN 1 WHEN abs(s.real_10y_rate - f.real_10y_rate) > 1e-9 * greatest(abs(s.real_10y_rate), abs(f.real_10y_rate)) THEN 1 ELSE 0 END) + (CASE WHEN s.real_fedfunds_rate IS NULL AND f.real_fedfunds_rate IS NULL THEN 0 WHEN s.real_fedfunds_rate IS NULL OR f.real_fedfunds_rate IS NULL THEN 1 WHEN abs(s.real_fedfunds_rate - f.real_fedfunds_rate) > 1e-9 * greatest(abs(s.real_fedfunds_rate), abs(f.real_fedfunds_rate)) THEN 1 ELSE 0 END) + (CASE WHEN s.industrial_production_yoy IS NULL AND f.industrial_production_yoy IS NULL THEN 0 WHEN s.industrial_production_yoy IS NULL OR f.industrial_production_yoy IS NULL THEN 1 WHEN abs(s.industrial_production_yoy - f.industrial_production_yoy) > 1e-9 * greatest(abs(s.industrial_production_yoy), abs(f.industrial_production_yoy)) THEN 1 ELSE 0 END) + (CASE WHEN s.recession_regime IS NULL AND f.recession_regime IS NULL THEN 0 WHEN s.recession_regime IS NULL OR f.recession_regime IS NULL THEN 1 WHEN abs(s.recession_regime - f.recession_regime) > 1e-9 * greatest(abs(s.recession_regime), abs(f.recession_regime)) THEN 1 ELSE 0 END) END::INTEGER AS n_diff,
         f.month IS NULL AS fresh_missing
  FROM stored s LEFT JOIN feat f ON f.panel = s.panel AND f.month = s.month)
WHERE fresh_missing OR n_diff > 0
