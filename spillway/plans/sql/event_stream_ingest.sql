SELECT DISTINCT * FROM trace_events
