-- Typed observation rows of every applied observation response with sound JSON and dates.
WITH dedup AS (SELECT DISTINCT * FROM api_payloads),
used AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series_id, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM dedup WHERE http_status = 200) WHERE rn = 1
),
obsr AS (
  SELECT panel, series_id, json_extract(body, '$.observations') AS arr
  FROM used WHERE endpoint = 'series/observations' AND json_valid(body)
),
elems AS (
  SELECT panel, series_id, unnest(CAST(arr AS JSON[])) AS e
  FROM obsr WHERE arr IS NOT NULL AND json_type(arr) = 'ARRAY'
),
bad AS (
  SELECT DISTINCT panel, series_id FROM elems
  WHERE NOT coalesce(regexp_full_match(e ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(e ->> 'date', '%Y-%m-%d') IS NOT NULL, false)
)
SELECT e.panel, e.series_id, CAST(e.e ->> 'date' AS DATE) AS date,
       CASE WHEN regexp_full_match(trim(e.e ->> 'value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(e.e ->> 'value') AS DOUBLE) END AS value
FROM elems e
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.panel = e.panel AND b.series_id = e.series_id)
