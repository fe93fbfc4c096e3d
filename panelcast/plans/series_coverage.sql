-- Rows, first and last date per series.
SELECT panel, series_id, count(*)::BIGINT AS n, min(date) AS first_date, max(date) AS last_date
FROM macro_observations GROUP BY panel, series_id
