-- Catalog rows from the applied metadata response of each requested series.
WITH dedup AS (SELECT DISTINCT * FROM api_payloads),
used AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM dedup WHERE http_status = 200) WHERE rn = 1
),
items AS (
  SELECT panel, series_id, json_extract(body, '$.seriess[0]') AS item
  FROM used WHERE endpoint = 'series' AND json_valid(body)
)
SELECT panel, series_id, item ->> 'id' AS catalog_id,
       coalesce(nullif(item ->> 'title', ''), item ->> 'id') AS title,
       item ->> 'frequency' AS frequency, item ->> 'units' AS units, 'ECONDATA' AS source
FROM items WHERE item IS NOT NULL
