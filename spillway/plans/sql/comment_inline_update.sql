WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
lib AS (SELECT blob_string FROM blob_library WHERE id = 1),
upd AS (SELECT c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_acctbal, CASE WHEN c_custkey = 1 AND EXISTS (SELECT 1 FROM lib) THEN (SELECT blob_string FROM lib) ELSE c_comment END AS c_comment, c_companylogo AS c_companylogo FROM clean),
w AS (SELECT *, 45 + coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0) + coalesce(octet_length(c_companylogo), 0) AS width FROM upd),
u AS (
  SELECT c_custkey, w.width, 'c_name' AS column_name, 1 AS idx, c_name IS NULL AS is_null, coalesce(strlen(c_name), 0) AS b, true AS movable FROM w
  UNION ALL SELECT c_custkey, w.width, 'c_address' AS column_name, 2 AS idx, c_address IS NULL AS is_null, coalesce(strlen(c_address), 0) AS b, true AS movable FROM w
  UNION ALL SELECT c_custkey, w.width, 'c_comment' AS column_name, 3 AS idx, c_comment IS NULL AS is_null, coalesce(strlen(c_comment), 0) AS b, true AS movable FROM w
  UNION ALL SELECT c_custkey, w.width, 'c_companylogo' AS column_name, 4 AS idx, c_companylogo IS NULL AS is_null, coalesce(octet_length(c_companylogo), 0) AS b, true AS movable FROM w),
r AS (
  SELECT *, width - coalesce(sum(b) OVER (PARTITION BY c_custkey, movable ORDER BY b DESC, idx
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rest
  FROM u),
placed AS (
  SELECT c_custkey, column_name, idx, width, CASE WHEN is_null THEN NULL ELSE b END::BIGINT AS bytes,
         CASE WHEN is_null THEN 'null'
              WHEN movable AND rest > 8060 THEN (CASE WHEN column_name = 'c_companylogo' THEN 'lob' ELSE 'overflow' END)
              ELSE 'inline' END AS placement
  FROM r)
SELECT p.c_custkey, p.bytes AS comment_bytes, p.width::BIGINT AS row_width, p.placement AS comment_placement,
       EXISTS (SELECT 1 FROM lib) AS changed
FROM placed p WHERE p.c_custkey = 1 AND p.column_name = 'c_comment'
