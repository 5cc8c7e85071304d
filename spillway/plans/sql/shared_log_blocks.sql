WITH l AS (SELECT DISTINCT * FROM log_records)
SELECT left(current_lsn, length(current_lsn) - 5) AS block, count(DISTINCT transaction_id)::BIGINT AS transactions,
       count(*)::BIGINT AS records, min(current_lsn) AS first_lsn, max(current_lsn) AS last_lsn
FROM l GROUP BY 1
HAVING count(DISTINCT transaction_id) > 1
