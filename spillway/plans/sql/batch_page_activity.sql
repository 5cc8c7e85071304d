WITH e AS (SELECT DISTINCT * FROM trace_events),
edges AS (
  SELECT session_id, event_seq, event_name, event_time, database_name, is_system, batch_text,
         lead(event_name) OVER s AS next_name, lead(event_time) OVER s AS next_time, lead(event_seq) OVER s AS next_seq
  FROM e WHERE event_name IN ('sql_batch_starting', 'sql_batch_completed')
  WINDOW s AS (PARTITION BY session_id ORDER BY event_time, event_seq)),
b AS (SELECT * FROM edges WHERE event_name = 'sql_batch_starting')
SELECT b.event_seq AS start_seq, b.session_id, b.database_name, b.is_system, b.batch_text, b.event_time AS started_at,
       CASE WHEN b.next_name = 'sql_batch_completed' THEN b.next_time END AS completed_at,
       count(*) FILTER (p.event_name = 'physical_page_write') AS page_writes,
       count(*) FILTER (p.event_name = 'page_split') AS page_splits,
       count(*) FILTER (p.event_name = 'lock_acquired' AND p.resource_type = 'PAGE') AS page_locks
FROM b LEFT JOIN e p ON p.session_id = b.session_id AND (p.event_time, p.event_seq) > (b.event_time, b.event_seq)
  AND (b.next_seq IS NULL OR (p.event_time, p.event_seq) < (b.next_time, b.next_seq))
GROUP BY ALL
