-- Requested series whose responses cannot be applied, with the first reason.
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
)
SELECT panel, series_id, reason FROM validated WHERE reason IS NOT NULL
