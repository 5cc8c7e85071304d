WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
u AS (SELECT DISTINCT * FROM customer_updates),
valid AS (
  SELECT * FROM u
  WHERE c_custkey IS NOT NULL AND column_name IN ('c_comment', 'c_name', 'c_address', 'c_companylogo')
    AND c_custkey NOT IN (SELECT c_custkey FROM bad)),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey, column_name
                                              ORDER BY changed_at DESC, update_id DESC) AS rn FROM valid)
  WHERE rn = 1),
keys AS (SELECT c_custkey FROM clean UNION SELECT c_custkey FROM win),
merged AS (
  SELECT keys.c_custkey, c.c_mktsegment, c.c_nationkey,
         CASE WHEN wn.c_custkey IS NOT NULL THEN wn.text_value ELSE c.c_name END AS c_name,
         CASE WHEN wa.c_custkey IS NOT NULL THEN wa.text_value ELSE c.c_address END AS c_address,
         c.c_phone, c.c_acctbal,
         CASE WHEN wc.c_custkey IS NOT NULL THEN wc.text_value ELSE c.c_comment END AS c_comment,
         CASE WHEN wl.c_custkey IS NOT NULL THEN wl.binary_value ELSE c.c_companylogo END AS c_companylogo
  FROM keys LEFT JOIN clean c ON c.c_custkey = keys.c_custkey
  LEFT JOIN win wn ON wn.c_custkey = keys.c_custkey AND wn.column_name = 'c_name'
  LEFT JOIN win wa ON wa.c_custkey = keys.c_custkey AND wa.column_name = 'c_address'
  LEFT JOIN win wc ON wc.c_custkey = keys.c_custkey AND wc.column_name = 'c_comment'
  LEFT JOIN win wl ON wl.c_custkey = keys.c_custkey AND wl.column_name = 'c_companylogo')
SELECT * FROM merged
