WITH e AS (
  SELECT DISTINCT event_seq, event_time, event_name, file_id FROM trace_events
  WHERE event_name IN ('physical_page_write', 'page_split') AND database_name = 'ErpLab')
SELECT r.id, r.name, r.num_of_rows, date_diff('millisecond', r.start_date, r.end_date) AS diff_ms,
       CASE WHEN r.end_date >= r.start_date THEN count(*) FILTER (event_name = 'physical_page_write') END AS page_writes,
       CASE WHEN r.end_date >= r.start_date THEN count(*) FILTER (event_name = 'page_split') END AS page_splits,
       CASE WHEN r.end_date >= r.start_date
            THEN count(DISTINCT file_id) FILTER (event_name = 'physical_page_write') END AS files_written
FROM run_log r LEFT JOIN e ON e.event_time BETWEEN r.start_date AND r.end_date
GROUP BY r.id, r.name, r.num_of_rows, r.start_date, r.end_date
