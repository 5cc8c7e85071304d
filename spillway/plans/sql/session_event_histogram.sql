SELECT session_id, count(DISTINCT event_seq)::BIGINT AS events FROM trace_events GROUP BY session_id
