SELECT file_id, count(DISTINCT event_seq)::BIGINT AS events FROM trace_events
WHERE event_name = 'physical_page_write' AND database_name = 'ErpLab' GROUP BY file_id
