-- The research view over observations synced from the landed responses and fully refreshed features.
WITH synced_observations AS (
WITH dedup AS (SELECT DISTINCT * FROM api_payloads),
used AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM dedup WHERE http_status = 200) WHERE rn = 1
),
requested AS (SELECT DISTINCT panel, series_id FROM dedup),
meta AS (
  SELECT panel, series_id, NOT json_valid(body) AS bad_json,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.seriess[0]') END AS item
  FROM used WHERE endpoint = 'series'
),
obsr AS (
  SELECT panel, series_id, NOT json_valid(body) AS bad_json,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.observations') END AS arr
  FROM used WHERE endpoint = 'series/observations'
),
elems AS (
  SELECT panel, series_id, unnest(CAST(arr AS JSON[])) AS e
  FROM obsr WHERE arr IS NOT NULL AND json_type(arr) = 'ARRAY'
),
checks AS (
  SELECT panel, series_id,
         bool_or(NOT coalesce(regexp_full_match(e ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(e ->> 'date', '%Y-%m-%d') IS NOT NULL, false)) AS bad_date,
         count(e ->> 'date') <> count(DISTINCT e ->> 'date') AS duplicate_date,
         count(*) AS n
  FROM elems GROUP BY panel, series_id
),
validated AS (
  SELECT r.panel, r.series_id,
         CASE WHEN m.panel IS NULL OR o.panel IS NULL THEN 'http_error'
              WHEN m.bad_json OR o.bad_json THEN 'bad_json'
              WHEN m.item IS NULL THEN 'no_metadata'
              WHEN coalesce(c.bad_date, false) THEN 'bad_date'
              WHEN coalesce(c.duplicate_date, false) THEN 'duplicate_date'
              WHEN (m.item ->> 'id') IS DISTINCT FROM r.series_id THEN 'id_mismatch' END AS reason,
         coalesce(c.n, 0)::BIGINT AS n, m.item
  FROM requested r
  LEFT JOIN meta m ON m.panel = r.panel AND m.series_id = r.series_id
  LEFT JOIN obsr o ON o.panel = r.panel AND o.series_id = r.series_id
  LEFT JOIN checks c ON c.panel = r.panel AND c.series_id = r.series_id
),
parsed AS (
  SELECT e.panel, e.series_id, CAST(e.e ->> 'date' AS DATE) AS date,
         CASE WHEN regexp_full_match(trim(e.e ->> 'value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(e.e ->> 'value') AS DOUBLE) END AS value
  FROM elems e
  JOIN validated v ON v.panel = e.panel AND v.series_id = e.series_id
  WHERE v.reason IS NULL OR v.reason = 'id_mismatch'
),
stored AS (
  SELECT panel, series_id, date, value, created_at FROM (
    SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at,
           row_number() OVER (PARTITION BY panel, series_id, date
                              ORDER BY created_at DESC, value IS NULL, value DESC) AS rn
    FROM macro_observations) WHERE rn = 1
)
SELECT coalesce(s.panel, p.panel) AS panel, coalesce(s.series_id, p.series_id) AS series_id,
       coalesce(s.date, p.date) AS date,
       CASE WHEN p.panel IS NOT NULL THEN p.value ELSE s.value END AS value,
       CASE WHEN s.panel IS NOT NULL THEN s.created_at ELSE TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS created_at
FROM stored s FULL OUTER JOIN parsed p ON p.panel = s.panel AND p.series_id = s.series_id AND p.date = s.date
),
refreshed_features AS (
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM synced_observations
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
fstored AS (
  SELECT panel, month, inflation_yoy, core_inflation_yoy, spread_10y_2y, spread_10y_3m, real_10y_rate, real_fedfunds_rate, industrial_production_yoy, recession_regime, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, month ORDER BY updated_at DESC, created_at DESC,
                                 inflation_yoy IS NULL, inflation_yoy DESC, core_inflation_yoy IS NULL, core_inflation_yoy DESC, spread_10y_2y IS NULL, spread_10y_2y DESC, spread_10y_3m IS NULL, spread_10y_3m DESC, real_10y_rate IS NULL, real_10y_rate DESC, real_fedfunds_rate IS NULL, real_fedfunds_rate DESC, industrial_production_yoy IS NULL, industrial_production_yoy DESC, recession_regime IS NULL, recession_regime DESC) AS rn
    FROM feature_store) WHERE rn = 1
),
batch AS (SELECT * FROM feat)
SELECT coalesce(s.panel, b.panel) AS panel, coalesce(s.month, b.month) AS month,
       CASE WHEN b.panel IS NOT NULL THEN b.inflation_yoy ELSE s.inflation_yoy END AS inflation_yoy,
       CASE WHEN b.panel IS NOT NULL THEN b.core_inflation_yoy ELSE s.core_inflation_yoy END AS core_inflation_yoy,
       CASE WHEN b.panel IS NOT NULL THEN b.spread_10y_2y ELSE s.spread_10y_2y END AS spread_10y_2y,
       CASE WHEN b.panel IS NOT NULL THEN b.spread_10y_3m ELSE s.spread_10y_3m END AS spread_10y_3m,
       CASE WHEN b.panel IS NOT NULL THEN b.real_10y_rate ELSE s.real_10y_rate END AS real_10y_rate,
       CASE WHEN b.panel IS NOT NULL THEN b.real_fedfunds_rate ELSE s.real_fedfunds_rate END AS real_fedfunds_rate,
       CASE WHEN b.panel IS NOT NULL THEN b.industrial_production_yoy ELSE s.industrial_production_yoy END AS industrial_production_yoy,
       CASE WHEN b.panel IS NOT NULL THEN b.recession_regime ELSE s.recession_regime END AS recession_regime,
       CASE WHEN s.panel IS NOT NULL THEN s.created_at ELSE TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS created_at,
       CASE WHEN b.panel IS NOT NULL THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' ELSE s.updated_at END AS updated_at
FROM fstored s FULL OUTER JOIN batch b ON b.panel = s.panel AND b.month = s.month
)
SELECT * FROM (
WITH obs AS (
  SELECT panel, series_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, created_at
  FROM synced_observations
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
stored AS (
  SELECT panel, month, inflation_yoy, core_inflation_yoy, spread_10y_2y, spread_10y_3m, real_10y_rate, real_fedfunds_rate, industrial_production_yoy, recession_regime, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, month ORDER BY updated_at DESC, created_at DESC,
                                 inflation_yoy IS NULL, inflation_yoy DESC, core_inflation_yoy IS NULL, core_inflation_yoy DESC, spread_10y_2y IS NULL, spread_10y_2y DESC, spread_10y_3m IS NULL, spread_10y_3m DESC, real_10y_rate IS NULL, real_10y_rate DESC, real_fedfunds_rate IS NULL, real_fedfunds_rate DESC, industrial_production_yoy IS NULL, industrial_production_yoy DESC, recession_regime IS NULL, recession_regime DESC) AS rn
    FROM refreshed_features) WHERE rn = 1
)
SELECT w.*, s.inflation_yoy, s.core_inflation_yoy, s.spread_10y_2y, s.spread_10y_3m, s.real_10y_rate, s.real_fedfunds_rate, s.industrial_production_yoy, s.recession_regime FROM wide w LEFT JOIN stored s ON s.panel = w.panel AND s.month = w.month
)
