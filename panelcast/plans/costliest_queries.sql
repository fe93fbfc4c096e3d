-- Statement patterns by total time, descending.
WITH usage AS (
  SELECT r.rolname AS username, d.datname AS database_name, s.calls, s.rows,
         round(s.total_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_exec_ms,
         round(s.mean_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS mean_exec_ms,
         s.shared_blks_hit, s.shared_blks_read, s.temp_blks_written,
         substring(s.query, 1, 500) AS query_sample, s.total_exec_time
  FROM statement_stats s JOIN db_roles r ON r.oid = s.userid JOIN db_list d ON d.oid = s.dbid
  WHERE d.datname = 'macro_research'
)
SELECT username, calls, rows, total_exec_ms, mean_exec_ms, query_sample FROM usage ORDER BY total_exec_ms DESC
