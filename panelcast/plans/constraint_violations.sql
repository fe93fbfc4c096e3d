-- Duplicate keys, NULL required columns and over-long strings per table.
SELECT 'series_catalog' AS table_name, 'duplicate_key' AS rule,
       (SELECT count(*) FROM (SELECT panel, series_id FROM series_catalog GROUP BY ALL HAVING count(*) > 1))::BIGINT AS n
UNION ALL SELECT 'series_catalog', 'null_required',
       (SELECT count(*) FROM series_catalog WHERE series_id IS NULL OR title IS NULL OR source IS NULL OR created_at IS NULL)
UNION ALL SELECT 'series_catalog', 'too_long',
       (SELECT count(*) FROM series_catalog WHERE coalesce(length(series_id) > 64, false) OR coalesce(length(title) > 512, false)
          OR coalesce(length(frequency) > 128, false) OR coalesce(length(units) > 128, false) OR coalesce(length(source) > 128, false))
UNION ALL SELECT 'macro_observations', 'duplicate_key',
       (SELECT count(*) FROM (SELECT panel, series_id, date FROM macro_observations GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'macro_observations', 'null_required',
       (SELECT count(*) FROM macro_observations WHERE series_id IS NULL OR date IS NULL OR created_at IS NULL)
UNION ALL SELECT 'macro_observations', 'too_long',
       (SELECT count(*) FROM macro_observations WHERE coalesce(length(series_id) > 64, false))
UNION ALL SELECT 'feature_store', 'duplicate_key',
       (SELECT count(*) FROM (SELECT panel, month FROM feature_store GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'feature_store', 'null_required',
       (SELECT count(*) FROM feature_store WHERE month IS NULL OR created_at IS NULL OR updated_at IS NULL)
UNION ALL SELECT 'feature_store', 'too_long', 0
