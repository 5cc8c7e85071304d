WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
w AS (
  SELECT *, coalesce(strlen(c_name), 0) AS bn, coalesce(strlen(c_address), 0) AS ba,
         coalesce(strlen(c_comment), 0) AS bc, coalesce(octet_length(c_companylogo), 0) AS bl,
         45 + coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0)
            + coalesce(octet_length(c_companylogo), 0) AS width
  FROM clean),
u AS (
  SELECT c_custkey, width, 'c_name' AS column_name, 1 AS idx, c_name IS NULL AS is_null, bn AS b FROM w
  UNION ALL SELECT c_custkey, width, 'c_address', 2, c_address IS NULL, ba FROM w
  UNION ALL SELECT c_custkey, width, 'c_comment', 3, c_comment IS NULL, bc FROM w
  UNION ALL SELECT c_custkey, width, 'c_companylogo', 4, c_companylogo IS NULL, bl FROM w),
r AS (
  SELECT *, width - coalesce(sum(b) OVER (PARTITION BY c_custkey ORDER BY b DESC, idx
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rest
  FROM u),
placed AS (
  SELECT c_custkey, column_name, idx, width, CASE WHEN is_null THEN NULL ELSE b END::BIGINT AS bytes,
         CASE WHEN is_null THEN 'null'
              WHEN rest > 8060 THEN (CASE WHEN column_name = 'c_companylogo' THEN 'lob' ELSE 'overflow' END)
              ELSE 'inline' END AS placement
  FROM r)
SELECT column_name, placement, count(*)::BIGINT AS "values", coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM placed GROUP BY column_name, placement
