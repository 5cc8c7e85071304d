WITH l AS (SELECT DISTINCT * FROM log_records),
blocks AS (SELECT DISTINCT left(current_lsn, length(current_lsn) - 5) AS b FROM l
           WHERE transaction_name = 'UpdateRecord')
SELECT current_lsn, operation, context, log_record_length, alloc_unit_name, page_id, slot_id
FROM l
WHERE left(current_lsn, length(current_lsn) - 5) IN (SELECT b FROM blocks)
  AND context <> 'LCX_NULL' AND operation <> 'LOP_INSYSXACT'
ORDER BY current_lsn
