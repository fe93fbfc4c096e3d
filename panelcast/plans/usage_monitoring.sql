-- Per-user totals over the per-statement usage.
WITH usage AS (
  SELECT r.rolname AS username, d.datname AS database_name, s.calls, s.rows,
         round(s.total_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_exec_ms,
         round(s.mean_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS mean_exec_ms,
         s.shared_blks_hit, s.shared_blks_read, s.temp_blks_written,
         substring(s.query, 1, 500) AS query_sample, s.total_exec_time
  FROM statement_stats s JOIN db_roles r ON r.oid = s.userid JOIN db_list d ON d.oid = s.dbid
  WHERE d.datname = 'macro_research'
),
summary AS (
  SELECT username, count(*)::BIGINT AS query_patterns, sum(calls)::BIGINT AS total_calls,
         sum(rows)::BIGINT AS total_rows_returned, sum(total_exec_ms)::DECIMAL(38,2) AS total_exec_ms,
         round(sum(mean_exec_ms)::DECIMAL(38,2) / count(*), 2)::DECIMAL(38,2) AS avg_mean_exec_ms,
         sum(shared_blks_read)::BIGINT AS shared_blocks_read, sum(temp_blks_written)::BIGINT AS temp_blocks_written
  FROM usage GROUP BY username
)
SELECT * FROM summary ORDER BY total_exec_ms DESC
