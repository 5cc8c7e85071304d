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
  FROM r),
wa AS (
  SELECT c_custkey, any_value(width) - coalesce(sum(bytes) FILTER (WHERE placement IN ('overflow', 'lob')), 0)
           AS width_after,
         count(*) FILTER (WHERE placement = 'inline') AS kept_variable
  FROM placed GROUP BY c_custkey),
fixed AS (
  SELECT c_custkey, 1 + (c_mktsegment IS NOT NULL)::INT + (c_nationkey IS NOT NULL)::INT
           + (c_phone IS NOT NULL)::INT + (c_acctbal IS NOT NULL)::INT AS kept_fixed
  FROM clean),
foot AS (
  SELECT 'base' AS copy, 'in_row' AS storage_class, count(*) AS rows, sum(kept_fixed + kept_variable) AS "values",
         0 AS chunks, sum(width_after) AS bytes
  FROM wa JOIN fixed USING (c_custkey)
  UNION ALL
  SELECT 'base', placement, count(DISTINCT c_custkey), count(*), sum(greatest(1, ceil(bytes / 8000.0))), sum(bytes)
  FROM placed WHERE placement IN ('overflow', 'lob') GROUP BY placement
  UNION ALL
  SELECT 'by_nation', 'in_row', count(*), count(c_nationkey) + count(c_custkey) + count(c_companylogo), 0,
         12 * count(*) + coalesce(sum(octet_length(c_companylogo)), 0)
  FROM clean)
SELECT copy, storage_class, rows::BIGINT AS rows, "values"::BIGINT AS "values", chunks::BIGINT AS chunks,
       bytes::BIGINT AS bytes, bytes / 1048576.0 AS mb
FROM foot
