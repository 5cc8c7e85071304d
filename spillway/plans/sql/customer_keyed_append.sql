WITH d AS (SELECT DISTINCT * FROM customers),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1))
SELECT *, false AS appended FROM clean
UNION ALL
SELECT c_custkey, c_mktsegment || repeat(' ', 10 - strlen(c_mktsegment)), c_nationkey, c_name, NULL, NULL,
       CAST(c_acctbal AS DECIMAL(19, 4)), NULL, NULL, true
FROM customer
WHERE c_custkey NOT IN (SELECT c_custkey FROM customers) AND c_nationkey IS NOT NULL
  AND coalesce(strlen(c_name), 0) <= 256 AND coalesce(strlen(c_mktsegment), 0) <= 10
  AND (c_acctbal IS NULL OR abs(c_acctbal) < 1e15)
