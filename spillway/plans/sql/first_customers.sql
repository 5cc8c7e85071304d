WITH keys AS (
  SELECT DISTINCT c_custkey FROM customers ORDER BY c_custkey ASC NULLS FIRST LIMIT 10)
SELECT DISTINCT c.* FROM customers c
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.c_custkey IS NOT DISTINCT FROM c.c_custkey)
