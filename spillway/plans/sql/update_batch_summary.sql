WITH d AS (SELECT DISTINCT * FROM customers),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
u AS (SELECT DISTINCT * FROM customer_updates),
t AS (
  SELECT *, c_custkey IS NOT NULL
              AND column_name IN ('c_comment', 'c_name', 'c_address', 'c_companylogo')
              AND c_custkey NOT IN (SELECT c_custkey FROM bad) AS ok,
         coalesce(CASE WHEN column_name = 'c_companylogo' THEN octet_length(binary_value)
                       ELSE strlen(text_value) END, 0) AS n
  FROM u)
SELECT batch_name, count(*)::BIGINT AS updates, count(*) FILTER (WHERE ok)::BIGINT AS applied,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS refused,
       count(DISTINCT c_custkey) FILTER (WHERE ok)::BIGINT AS keys,
       coalesce(sum(n) FILTER (WHERE ok), 0)::BIGINT AS assigned_bytes,
       min(changed_at) AS first_change, max(changed_at) AS last_change
FROM t GROUP BY batch_name
