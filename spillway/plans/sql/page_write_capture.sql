SELECT DISTINCT event_seq, event_time, session_id, file_id, page_id FROM trace_events
WHERE event_name = 'physical_page_write' AND database_name = 'ErpLab'
