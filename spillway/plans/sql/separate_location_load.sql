WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
pic AS (SELECT blob_binary FROM blob_library WHERE id = 2 AND blob_binary IS NOT NULL),
n AS (SELECT count(*) AS n FROM customers),
loaded AS (
  SELECT c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_acctbal, c_comment,
         pic.blob_binary AS c_companylogo
  FROM clean, pic
  WHERE c_custkey BETWEEN 1 AND (SELECT n FROM n)),
w AS (SELECT *, 45 + coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0) + coalesce(octet_length(c_companylogo), 0) AS width FROM loaded),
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
  FROM r),
mv AS (SELECT s.c_custkey, p.column_name, p.placement,
         CASE p.column_name WHEN 'c_name' THEN encode(s.c_name) WHEN 'c_address' THEN encode(s.c_address)
              WHEN 'c_comment' THEN encode(s.c_comment) ELSE s.c_companylogo END AS v
  FROM loaded s JOIN placed p ON s.c_custkey = p.c_custkey
  WHERE p.placement IN ('overflow', 'lob'))
SELECT c_custkey, column_name, placement, seq::INTEGER AS seq, octet_length(v)::BIGINT AS total_bytes,
       unhex(substring(hex(v), (seq - 1) * 16000 + 1, 16000)) AS data
FROM mv, range(1, greatest(1, ceil(octet_length(v) / 8000.0))::BIGINT + 1) t(seq)
