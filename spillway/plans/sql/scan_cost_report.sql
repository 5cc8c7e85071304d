WITH b AS (
  SELECT 45 + coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0) AS base,
         coalesce(octet_length(c_companylogo), 0) AS logo
  FROM customers)
SELECT 'with_payload' AS column_set, count(*)::BIGINT AS rows, coalesce(sum(base + logo), 0)::BIGINT AS bytes FROM b
UNION ALL
SELECT 'without_payload', count(*)::BIGINT, coalesce(sum(base), 0)::BIGINT FROM b
