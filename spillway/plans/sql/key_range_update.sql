WITH d AS (SELECT DISTINCT * FROM customers),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1)),
win AS (
  SELECT c_custkey, column_name, text_value, binary_value FROM customer_updates
  WHERE batch_name = 'UpdateRecord' AND column_name IN ('c_comment', 'c_name', 'c_address', 'c_companylogo')
    AND c_custkey IN (SELECT c_custkey FROM clean)
  QUALIFY row_number() OVER (PARTITION BY c_custkey, column_name ORDER BY changed_at DESC, update_id DESC) = 1),
v AS (
  SELECT c_custkey, unnest([
    {'c': 'c_comment', 'n': strlen(c_comment)}, {'c': 'c_name', 'n': strlen(c_name)},
    {'c': 'c_address', 'n': strlen(c_address)}, {'c': 'c_companylogo', 'n': octet_length(c_companylogo)}], recursive := true)
  FROM clean),
each AS (
  SELECT v.c_custkey, win.c_custkey IS NOT NULL AS updated,
         coalesce(CASE WHEN win.c_custkey IS NULL THEN v.n WHEN v.c = 'c_companylogo' THEN octet_length(binary_value)
                       ELSE strlen(text_value) END, 0) AS n
  FROM v LEFT JOIN win ON win.c_custkey = v.c_custkey AND win.column_name = v.c)
SELECT CAST(floor(c_custkey / 1000) AS BIGINT) AS range_no, count(DISTINCT c_custkey) AS keys,
       count(DISTINCT c_custkey) FILTER (updated) AS keys_updated, CAST(sum(n) AS BIGINT) AS value_bytes,
       bool_or(updated) AS rewritten
FROM each GROUP BY 1
