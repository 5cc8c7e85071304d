WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k))
SELECT c_nationkey, c_custkey, c_companylogo FROM clean
