WITH d AS (SELECT DISTINCT * FROM customers),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1)),
filled AS (
  SELECT row_number() OVER (ORDER BY c_custkey) AS id, c_name AS c1, c_comment AS c2 FROM clean
  WHERE strlen(c_name) <= 256 AND strlen(c_comment) <= 8000),
built AS (
  FROM filled
  UNION ALL SELECT count(*) + 1, repeat('A', 200), repeat('B', 5460) FROM filled
  UNION ALL SELECT count(*) + 2, repeat('A', 100), repeat('B', 8000) FROM filled)
SELECT id, c1, c2, 8 + strlen(c1) + strlen(c2) AS row_width,
       CASE WHEN 8 + strlen(c1) + strlen(c2) > 8060 THEN 'overflow' ELSE 'inline' END AS c2_placement
FROM built
