-- The catalog with the parsed metadata of every landed metadata response merged in.
WITH dedup AS (SELECT DISTINCT * FROM api_payloads),
used AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM dedup WHERE http_status = 200) WHERE rn = 1
),
items AS (
  SELECT panel, series_id, json_extract(body, '$.seriess[0]') AS item
  FROM used WHERE endpoint = 'series' AND json_valid(body)
),
batch AS (
  SELECT panel, item ->> 'id' AS series_id, coalesce(nullif(item ->> 'title', ''), item ->> 'id') AS title,
         item ->> 'frequency' AS frequency, item ->> 'units' AS units, 'ECONDATA' AS source
  FROM items WHERE item IS NOT NULL
),
stored AS (
  SELECT panel, series_id, title, frequency, units, source, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id ORDER BY created_at DESC,
             title IS NULL, title DESC, frequency IS NULL, frequency DESC, units IS NULL, units DESC,
             source IS NULL, source DESC) AS rn
    FROM series_catalog) WHERE rn = 1
)
SELECT coalesce(s.panel, b.panel) AS panel, coalesce(s.series_id, b.series_id) AS series_id,
       CASE WHEN b.panel IS NOT NULL THEN b.title ELSE s.title END AS title,
       CASE WHEN b.panel IS NOT NULL THEN b.frequency ELSE s.frequency END AS frequency,
       CASE WHEN b.panel IS NOT NULL THEN b.units ELSE s.units END AS units,
       CASE WHEN b.panel IS NOT NULL THEN b.source ELSE s.source END AS source,
       CASE WHEN s.panel IS NOT NULL THEN s.created_at ELSE TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS created_at
FROM stored s FULL OUTER JOIN batch b ON b.panel = s.panel AND b.series_id = s.series_id
