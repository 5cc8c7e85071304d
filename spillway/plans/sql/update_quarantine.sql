WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
u AS (SELECT DISTINCT * FROM customer_updates),
q AS (
  SELECT update_id, c_custkey, column_name,
         list_sort(list_filter([
           CASE WHEN c_custkey IS NULL THEN 'null_key' END,
           CASE WHEN column_name IS NULL
                  OR column_name NOT IN ('c_comment', 'c_name', 'c_address', 'c_companylogo')
                THEN 'unknown_column' END,
           CASE WHEN c_custkey IN (SELECT c_custkey FROM bad) THEN 'quarantined_key' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM u)
SELECT * FROM q WHERE len(reasons) > 0
