WITH log AS (
  SELECT DISTINCT * FROM log_records WHERE regexp_full_match(page_id, '[0-9A-Fa-f]{4}:[0-9A-Fa-f]{8}')),
changes AS (
  SELECT CAST('0x' || page_id[1:4] AS INTEGER) AS file_id, CAST('0x' || page_id[6:] AS BIGINT) AS page_id, count(*) AS log_records,
         CAST(sum(log_record_length) AS BIGINT) AS log_bytes,
         count(*) FILTER (context IN ('LCX_TEXT_MIX', 'LCX_TEXT_TREE')) AS lob_records,
         count(DISTINCT transaction_id) AS transactions
  FROM log GROUP BY 1, 2),
writes AS (
  SELECT file_id, page_id, count(DISTINCT event_seq) FILTER (event_name = 'physical_page_write') AS page_writes,
         count(DISTINCT event_seq) FILTER (event_name = 'page_split') AS page_splits
  FROM trace_events
  WHERE event_name IN ('physical_page_write', 'page_split') AND database_name = 'ErpLab' AND file_id IS NOT NULL AND page_id IS NOT NULL
  GROUP BY 1, 2)
SELECT file_id, page_id, coalesce(log_records, 0) AS log_records, coalesce(log_bytes, 0) AS log_bytes,
       coalesce(lob_records, 0) AS lob_records, coalesce(transactions, 0) AS transactions,
       coalesce(page_writes, 0) AS page_writes, coalesce(page_splits, 0) AS page_splits
FROM changes FULL JOIN writes USING (file_id, page_id)
