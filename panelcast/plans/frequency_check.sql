-- Per series: distinct dates, exact median gap in days, the frequency it implies and the catalog's.
WITH dates AS (SELECT DISTINCT panel, series_id, date FROM macro_observations),
gaps AS (
  SELECT panel, series_id, date - lag(date) OVER (PARTITION BY panel, series_id ORDER BY date) AS gap FROM dates
),
per_series AS (
  SELECT panel, series_id, count(*)::BIGINT AS n_dates, median(gap)::DOUBLE AS median_gap_days
  FROM gaps GROUP BY panel, series_id
),
cat AS (
  SELECT panel, series_id, frequency FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id ORDER BY created_at DESC,
             frequency IS NULL, frequency DESC, title IS NULL, title DESC, units IS NULL, units DESC,
             source IS NULL, source DESC) AS rn
    FROM series_catalog) WHERE rn = 1
),
labelled AS (
  SELECT p.panel, p.series_id, p.n_dates, p.median_gap_days,
         CASE WHEN p.median_gap_days IS NULL THEN 'unknown'
              WHEN p.median_gap_days BETWEEN 0 AND 4 THEN 'daily'
              WHEN p.median_gap_days BETWEEN 5 AND 10 THEN 'weekly'
              WHEN p.median_gap_days BETWEEN 25 AND 35 THEN 'monthly'
              WHEN p.median_gap_days BETWEEN 80 AND 100 THEN 'quarterly'
              ELSE 'irregular' END AS inferred_frequency,
         nullif(lower(trim(split_part(c.frequency, ',', 1))), '') AS catalog_frequency
  FROM per_series p LEFT JOIN cat c ON c.panel = p.panel AND c.series_id = p.series_id
)
SELECT *, inferred_frequency = catalog_frequency AS consistent FROM labelled
