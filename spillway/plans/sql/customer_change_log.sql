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
  LEFT JOIN win wl ON wl.c_custkey = keys.c_custkey AND wl.column_name = 'c_companylogo'),
j AS (
  SELECT coalesce(b.c_custkey, a.c_custkey) AS c_custkey, b.c_custkey IS NOT NULL AS in_b,
         a.c_custkey IS NOT NULL AS in_a, b.c_mktsegment AS b_c_mktsegment, a.c_mktsegment AS a_c_mktsegment, b.c_nationkey AS b_c_nationkey, a.c_nationkey AS a_c_nationkey, b.c_name AS b_c_name, a.c_name AS a_c_name, b.c_address AS b_c_address, a.c_address AS a_c_address, b.c_phone AS b_c_phone, a.c_phone AS a_c_phone, b.c_acctbal AS b_c_acctbal, a.c_acctbal AS a_c_acctbal, b.c_comment AS b_c_comment, a.c_comment AS a_c_comment, b.c_companylogo AS b_c_companylogo, a.c_companylogo AS a_c_companylogo
  FROM clean b FULL OUTER JOIN merged a ON b.c_custkey = a.c_custkey),
e AS (
  SELECT c_custkey, 'c_mktsegment' AS column_name, in_a, in_b, strlen(b_c_mktsegment) AS ob, strlen(a_c_mktsegment) AS nb FROM j WHERE b_c_mktsegment IS DISTINCT FROM a_c_mktsegment
  UNION ALL SELECT c_custkey, 'c_nationkey' AS column_name, in_a, in_b, CASE WHEN b_c_nationkey IS NULL THEN NULL ELSE 4 END AS ob, CASE WHEN a_c_nationkey IS NULL THEN NULL ELSE 4 END AS nb FROM j WHERE b_c_nationkey IS DISTINCT FROM a_c_nationkey
  UNION ALL SELECT c_custkey, 'c_name' AS column_name, in_a, in_b, strlen(b_c_name) AS ob, strlen(a_c_name) AS nb FROM j WHERE b_c_name IS DISTINCT FROM a_c_name
  UNION ALL SELECT c_custkey, 'c_address' AS column_name, in_a, in_b, strlen(b_c_address) AS ob, strlen(a_c_address) AS nb FROM j WHERE b_c_address IS DISTINCT FROM a_c_address
  UNION ALL SELECT c_custkey, 'c_phone' AS column_name, in_a, in_b, strlen(b_c_phone) AS ob, strlen(a_c_phone) AS nb FROM j WHERE b_c_phone IS DISTINCT FROM a_c_phone
  UNION ALL SELECT c_custkey, 'c_acctbal' AS column_name, in_a, in_b, CASE WHEN b_c_acctbal IS NULL THEN NULL ELSE 8 END AS ob, CASE WHEN a_c_acctbal IS NULL THEN NULL ELSE 8 END AS nb FROM j WHERE b_c_acctbal IS DISTINCT FROM a_c_acctbal
  UNION ALL SELECT c_custkey, 'c_comment' AS column_name, in_a, in_b, strlen(b_c_comment) AS ob, strlen(a_c_comment) AS nb FROM j WHERE b_c_comment IS DISTINCT FROM a_c_comment
  UNION ALL SELECT c_custkey, 'c_companylogo' AS column_name, in_a, in_b, octet_length(b_c_companylogo) AS ob, octet_length(a_c_companylogo) AS nb FROM j WHERE b_c_companylogo IS DISTINCT FROM a_c_companylogo)
SELECT c_custkey, column_name,
       CASE WHEN in_a AND NOT in_b THEN 'insert' WHEN in_b AND NOT in_a THEN 'delete' ELSE 'update' END AS operation,
       ob::BIGINT AS old_bytes, nb::BIGINT AS new_bytes
FROM e
