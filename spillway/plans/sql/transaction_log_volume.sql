WITH l AS (SELECT DISTINCT * FROM log_records)
SELECT transaction_id,
       arg_min(transaction_name, current_lsn) FILTER (WHERE operation = 'LOP_BEGIN_XACT') AS transaction_name,
       count(*)::BIGINT AS records, coalesce(sum(log_record_length), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE context IN ('LCX_TEXT_MIX', 'LCX_TEXT_TREE'))::BIGINT AS lob_records,
       min(current_lsn) AS first_lsn, max(current_lsn) AS last_lsn,
       bool_or(operation = 'LOP_COMMIT_XACT') AS committed
FROM l GROUP BY transaction_id
