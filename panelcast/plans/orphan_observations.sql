-- Observation rows whose series has no catalog row.
SELECT o.panel, o.series_id, o.date, o.value, o.created_at
FROM macro_observations o
WHERE NOT EXISTS (SELECT 1 FROM series_catalog c WHERE c.panel = o.panel AND c.series_id = o.series_id)
