SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'customer_updates', count(*)::BIGINT FROM customer_updates
UNION ALL SELECT 'blob_library', count(*)::BIGINT FROM blob_library
UNION ALL SELECT 'wide_rows', count(*)::BIGINT FROM wide_rows
UNION ALL SELECT 'run_log', count(*)::BIGINT FROM run_log
UNION ALL SELECT 'log_records', count(*)::BIGINT FROM log_records
UNION ALL SELECT 'trace_events', count(*)::BIGINT FROM trace_events
