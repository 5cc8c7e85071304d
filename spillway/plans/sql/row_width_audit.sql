WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
cols AS (
  SELECT c_custkey, 'c_custkey' AS column_name, 1 AS idx, 8 AS b FROM clean
  UNION ALL SELECT c_custkey, 'c_mktsegment', 2, 10 FROM clean
  UNION ALL SELECT c_custkey, 'c_nationkey', 3, 4 FROM clean
  UNION ALL SELECT c_custkey, 'c_name', 4, coalesce(strlen(c_name), 0) FROM clean
  UNION ALL SELECT c_custkey, 'c_address', 5, coalesce(strlen(c_address), 0) FROM clean
  UNION ALL SELECT c_custkey, 'c_phone', 6, 15 FROM clean
  UNION ALL SELECT c_custkey, 'c_acctbal', 7, 8 FROM clean
  UNION ALL SELECT c_custkey, 'c_comment', 8, coalesce(strlen(c_comment), 0) FROM clean
  UNION ALL SELECT c_custkey, 'c_companylogo', 9, coalesce(octet_length(c_companylogo), 0) FROM clean),
ranked AS (
  SELECT *, sum(b) OVER (PARTITION BY c_custkey) AS width,
         row_number() OVER (PARTITION BY c_custkey ORDER BY b DESC, idx) AS rn
  FROM cols)
SELECT c_custkey, width::BIGINT AS width, column_name AS widest_column, b::BIGINT AS widest_bytes,
       width > 8060 AS over_limit
FROM ranked WHERE rn = 1
