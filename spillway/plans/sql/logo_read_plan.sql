WITH d AS (SELECT DISTINCT * FROM customers),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1)),
parts AS (
  SELECT c_custkey, octet_length(c_companylogo) AS n, unnest(range(1, 1 + CAST(ceil(octet_length(c_companylogo) / 4000) AS BIGINT))) AS part
  FROM clean)
SELECT c_custkey, CAST(part AS INTEGER) AS part, (part - 1) * 4000 AS first_byte, least(part * 4000, n) - 1 AS last_byte FROM parts
