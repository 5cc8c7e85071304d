WITH d AS (SELECT DISTINCT * FROM customers),
bad AS (SELECT c_custkey FROM d WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING count(*) > 1),
u AS (SELECT DISTINCT update_id, c_custkey, column_name, changed_at FROM customer_updates),
a AS (
  SELECT a.*, u.changed_at, a.arrival_id = min(a.arrival_id) OVER (PARTITION BY a.update_id) AS first,
         coalesce(u.c_custkey IS NOT NULL AND u.c_custkey NOT IN (SELECT c_custkey FROM bad)
                  AND u.column_name IN ('c_comment', 'c_name', 'c_address', 'c_companylogo'), false) AS valid
  FROM update_arrivals a LEFT JOIN u ON u.update_id = a.update_id)
SELECT batch_id, count(*) FILTER (first AND valid) AS applied, count(*) FILTER (first AND NOT valid) AS refused,
       count(*) FILTER (first AND changed_at < arrived_at - INTERVAL 10 MINUTE) AS late, max(changed_at) AS latest_changed_at
FROM a GROUP BY batch_id
