-- Complete rows of the six level columns from 1985.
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
)
SELECT panel, month, dgs10, dgs2, fedfunds, cpiaucsl, unrate, indpro FROM wide WHERE month >= DATE '1985-01-01' AND dgs10 IS NOT NULL AND dgs2 IS NOT NULL AND fedfunds IS NOT NULL AND cpiaucsl IS NOT NULL AND unrate IS NOT NULL AND indpro IS NOT NULL
