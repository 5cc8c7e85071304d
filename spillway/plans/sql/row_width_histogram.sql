WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
w AS (
  SELECT 45 + coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0)
            + coalesce(octet_length(c_companylogo), 0) AS width
  FROM clean)
SELECT (floor(width / 1000) * 1000)::BIGINT AS band_start, (floor(width / 1000) * 1000 + 999)::BIGINT AS band_end,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE width > 8060)::BIGINT AS over_limit_rows
FROM w GROUP BY 1, 2
