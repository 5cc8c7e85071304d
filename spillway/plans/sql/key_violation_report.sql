WITH n AS (
  SELECT c_custkey, count(*) AS n_rows FROM customers GROUP BY c_custkey),
d AS (
  SELECT c_custkey, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM customers) GROUP BY c_custkey)
SELECT n.c_custkey,
       CASE WHEN n.c_custkey IS NULL THEN 'null' WHEN d.n_distinct = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
       n.n_rows::BIGINT AS n_rows, d.n_distinct::BIGINT AS n_distinct
FROM n JOIN d ON n.c_custkey IS NOT DISTINCT FROM d.c_custkey
WHERE n.c_custkey IS NULL OR n.n_rows > 1
