WITH e AS (
  SELECT DISTINCT * FROM trace_events
  WHERE event_name = 'sql_batch_completed' AND is_system = false)
SELECT database_name, count(*)::BIGINT AS batches, coalesce(sum(duration_us), 0)::BIGINT AS total_duration_us,
       max(duration_us) AS max_duration_us, coalesce(sum(row_count), 0)::BIGINT AS rows_returned
FROM e GROUP BY database_name
