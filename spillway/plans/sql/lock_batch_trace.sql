SELECT DISTINCT event_seq, event_time, event_name, database_name, session_id, resource_type, lock_mode,
       page_id, batch_text
FROM trace_events
WHERE (event_name IN ('lock_acquired', 'lock_released') AND resource_type = 'PAGE'
       AND lower(database_name) = lower('demo_db'))
   OR (event_name IN ('sql_batch_starting', 'sql_batch_completed') AND is_system = false
       AND database_name = 'demo_db')
