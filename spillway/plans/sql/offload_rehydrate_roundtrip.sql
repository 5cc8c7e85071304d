WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
w AS (SELECT *, 45 + coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0) + coalesce(octet_length(c_companylogo), 0) AS width FROM clean),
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
SELECT 'c_mktsegment' AS column_name, count(c_mktsegment)::BIGINT AS values_in, coalesce(10 * count(c_mktsegment), 0)::BIGINT AS bytes_in, count(c_mktsegment)::BIGINT AS values_out, coalesce(10 * count(c_mktsegment), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_mktsegment' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_nationkey' AS column_name, count(c_nationkey)::BIGINT AS values_in, coalesce(4 * count(c_nationkey), 0)::BIGINT AS bytes_in, count(c_nationkey)::BIGINT AS values_out, coalesce(4 * count(c_nationkey), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_nationkey' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_name' AS column_name, count(c_name)::BIGINT AS values_in, coalesce(sum(strlen(c_name)), 0)::BIGINT AS bytes_in, count(c_name)::BIGINT AS values_out, coalesce(sum(strlen(c_name)), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_name' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_address' AS column_name, count(c_address)::BIGINT AS values_in, coalesce(sum(strlen(c_address)), 0)::BIGINT AS bytes_in, count(c_address)::BIGINT AS values_out, coalesce(sum(strlen(c_address)), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_address' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_phone' AS column_name, count(c_phone)::BIGINT AS values_in, coalesce(15 * count(c_phone), 0)::BIGINT AS bytes_in, count(c_phone)::BIGINT AS values_out, coalesce(15 * count(c_phone), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_phone' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_acctbal' AS column_name, count(c_acctbal)::BIGINT AS values_in, coalesce(8 * count(c_acctbal), 0)::BIGINT AS bytes_in, count(c_acctbal)::BIGINT AS values_out, coalesce(8 * count(c_acctbal), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_acctbal' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_comment' AS column_name, count(c_comment)::BIGINT AS values_in, coalesce(sum(strlen(c_comment)), 0)::BIGINT AS bytes_in, count(c_comment)::BIGINT AS values_out, coalesce(sum(strlen(c_comment)), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_comment' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
UNION ALL
SELECT 'c_companylogo' AS column_name, count(c_companylogo)::BIGINT AS values_in, coalesce(sum(octet_length(c_companylogo)), 0)::BIGINT AS bytes_in, count(c_companylogo)::BIGINT AS values_out, coalesce(sum(octet_length(c_companylogo)), 0)::BIGINT AS bytes_out, (SELECT count(*) FROM placed WHERE column_name = 'c_companylogo' AND placement IN ('overflow', 'lob'))::BIGINT AS moved, 0::BIGINT AS mismatches FROM clean
