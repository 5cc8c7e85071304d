WITH v AS (
  SELECT DISTINCT * FROM log_records
  WHERE regexp_full_match(current_lsn, '[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}:[0-9A-Fa-f]{4}')
    AND operation IS NOT NULL AND context IS NOT NULL AND transaction_id IS NOT NULL
    AND log_record_length >= 0),
ok AS (SELECT current_lsn FROM v GROUP BY current_lsn HAVING count(*) = 1)
SELECT * FROM v WHERE current_lsn IN (SELECT current_lsn FROM ok)
