-- Which stored tables and research views each user's statements read and write.
WITH statements AS (
  SELECT r.rolname AS username, s.calls,
         round(s.total_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS ms,
         regexp_replace(s.query, '(?s)''[^'']*''|--[^\n]*|/\*.*?\*/', ' ', 'g') AS code
  FROM statement_stats s JOIN db_roles r ON r.oid = s.userid JOIN db_list d ON d.oid = s.dbid
  WHERE d.datname = 'macro_research'
), names AS (
  SELECT unnest(['macro_observations', 'series_catalog', 'feature_store',
                 'monthly_long', 'monthly_wide', 'monthly_features']) AS table_name
)
SELECT username, table_name, count(*) AS query_patterns, sum(calls)::BIGINT AS total_calls,
       coalesce(sum(calls) FILTER (regexp_matches(code,
         '(^|[^\p{L}\p{N}_$])(insert\s+into|update|delete\s+from|merge\s+into|truncate|truncate\s+table)\s+'
         || '(\w+\s*\.\s*)?' || table_name || '($|[^\p{L}\p{N}_$])', 'i')), 0)::BIGINT AS write_calls,
       sum(ms)::DECIMAL(38,2) AS total_exec_ms
FROM statements JOIN names
  ON regexp_matches(code, '(^|[^\p{L}\p{N}_$])' || table_name || '($|[^\p{L}\p{N}_$])', 'i')
GROUP BY username, table_name
