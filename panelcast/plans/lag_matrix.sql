-- The VAR input with twelve row lags of every variable per panel.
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
levels AS (SELECT * FROM wide WHERE month >= DATE '1985-01-01'),
vin AS (
  SELECT panel, month,
    dgs10 - lag(dgs10) OVER w AS d_dgs10,
    dgs2 - lag(dgs2) OVER w AS d_dgs2,
    fedfunds - lag(fedfunds) OVER w AS d_fedfunds,
    100 * (CASE WHEN cpiaucsl > 0 THEN ln(cpiaucsl) END - CASE WHEN lag(cpiaucsl) OVER w > 0 THEN ln(lag(cpiaucsl) OVER w) END) AS inflation,
    unrate - lag(unrate) OVER w AS d_unrate,
    100 * (CASE WHEN indpro > 0 THEN ln(indpro) END - CASE WHEN lag(indpro) OVER w > 0 THEN ln(lag(indpro) OVER w) END) AS indpro_growth
  FROM levels WINDOW w AS (PARTITION BY panel ORDER BY month)
),
complete AS (SELECT * FROM vin WHERE d_dgs10 IS NOT NULL AND d_dgs2 IS NOT NULL AND d_fedfunds IS NOT NULL AND inflation IS NOT NULL AND d_unrate IS NOT NULL AND indpro_growth IS NOT NULL)
SELECT panel, month, d_dgs10, d_dgs2, d_fedfunds, inflation, d_unrate, indpro_growth,
  lag(d_dgs10, 1) OVER w AS d_dgs10_l1,
  lag(d_dgs2, 1) OVER w AS d_dgs2_l1,
  lag(d_fedfunds, 1) OVER w AS d_fedfunds_l1,
  lag(inflation, 1) OVER w AS inflation_l1,
  lag(d_unrate, 1) OVER w AS d_unrate_l1,
  lag(indpro_growth, 1) OVER w AS indpro_growth_l1,
  lag(d_dgs10, 2) OVER w AS d_dgs10_l2,
  lag(d_dgs2, 2) OVER w AS d_dgs2_l2,
  lag(d_fedfunds, 2) OVER w AS d_fedfunds_l2,
  lag(inflation, 2) OVER w AS inflation_l2,
  lag(d_unrate, 2) OVER w AS d_unrate_l2,
  lag(indpro_growth, 2) OVER w AS indpro_growth_l2,
  lag(d_dgs10, 3) OVER w AS d_dgs10_l3,
  lag(d_dgs2, 3) OVER w AS d_dgs2_l3,
  lag(d_fedfunds, 3) OVER w AS d_fedfunds_l3,
  lag(inflation, 3) OVER w AS inflation_l3,
  lag(d_unrate, 3) OVER w AS d_unrate_l3,
  lag(indpro_growth, 3) OVER w AS indpro_growth_l3,
  lag(d_dgs10, 4) OVER w AS d_dgs10_l4,
  lag(d_dgs2, 4) OVER w AS d_dgs2_l4,
  lag(d_fedfunds, 4) OVER w AS d_fedfunds_l4,
  lag(inflation, 4) OVER w AS inflation_l4,
  lag(d_unrate, 4) OVER w AS d_unrate_l4,
  lag(indpro_growth, 4) OVER w AS indpro_growth_l4,
  lag(d_dgs10, 5) OVER w AS d_dgs10_l5,
  lag(d_dgs2, 5) OVER w AS d_dgs2_l5,
  lag(d_fedfunds, 5) OVER w AS d_fedfunds_l5,
  lag(inflation, 5) OVER w AS inflation_l5,
  lag(d_unrate, 5) OVER w AS d_unrate_l5,
  lag(indpro_growth, 5) OVER w AS indpro_growth_l5,
  lag(d_dgs10, 6) OVER w AS d_dgs10_l6,
  lag(d_dgs2, 6) OVER w AS d_dgs2_l6,
  lag(d_fedfunds, 6) OVER w AS d_fedfunds_l6,
  lag(inflation, 6) OVER w AS inflation_l6,
  lag(d_unrate, 6) OVER w AS d_unrate_l6,
  lag(indpro_growth, 6) OVER w AS indpro_growth_l6,
  lag(d_dgs10, 7) OVER w AS d_dgs10_l7,
  lag(d_dgs2, 7) OVER w AS d_dgs2_l7,
  lag(d_fedfunds, 7) OVER w AS d_fedfunds_l7,
  lag(inflation, 7) OVER w AS inflation_l7,
  lag(d_unrate, 7) OVER w AS d_unrate_l7,
  lag(indpro_growth, 7) OVER w AS indpro_growth_l7,
  lag(d_dgs10, 8) OVER w AS d_dgs10_l8,
  lag(d_dgs2, 8) OVER w AS d_dgs2_l8,
  lag(d_fedfunds, 8) OVER w AS d_fedfunds_l8,
  lag(inflation, 8) OVER w AS inflation_l8,
  lag(d_unrate, 8) OVER w AS d_unrate_l8,
  lag(indpro_growth, 8) OVER w AS indpro_growth_l8,
  lag(d_dgs10, 9) OVER w AS d_dgs10_l9,
  lag(d_dgs2, 9) OVER w AS d_dgs2_l9,
  lag(d_fedfunds, 9) OVER w AS d_fedfunds_l9,
  lag(inflation, 9) OVER w AS inflation_l9,
  lag(d_unrate, 9) OVER w AS d_unrate_l9,
  lag(indpro_growth, 9) OVER w AS indpro_growth_l9,
  lag(d_dgs10, 10) OVER w AS d_dgs10_l10,
  lag(d_dgs2, 10) OVER w AS d_dgs2_l10,
  lag(d_fedfunds, 10) OVER w AS d_fedfunds_l10,
  lag(inflation, 10) OVER w AS inflation_l10,
  lag(d_unrate, 10) OVER w AS d_unrate_l10,
  lag(indpro_growth, 10) OVER w AS indpro_growth_l10,
  lag(d_dgs10, 11) OVER w AS d_dgs10_l11,
  lag(d_dgs2, 11) OVER w AS d_dgs2_l11,
  lag(d_fedfunds, 11) OVER w AS d_fedfunds_l11,
  lag(inflation, 11) OVER w AS inflation_l11,
  lag(d_unrate, 11) OVER w AS d_unrate_l11,
  lag(indpro_growth, 11) OVER w AS indpro_growth_l11,
  lag(d_dgs10, 12) OVER w AS d_dgs10_l12,
  lag(d_dgs2, 12) OVER w AS d_dgs2_l12,
  lag(d_fedfunds, 12) OVER w AS d_fedfunds_l12,
  lag(inflation, 12) OVER w AS inflation_l12,
  lag(d_unrate, 12) OVER w AS d_unrate_l12,
  lag(indpro_growth, 12) OVER w AS indpro_growth_l12
FROM complete WINDOW w AS (PARTITION BY panel ORDER BY month)
