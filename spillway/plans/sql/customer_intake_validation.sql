WITH n AS (
  SELECT c_custkey, count(*) AS n_rows,
         bool_or(c_nationkey IS NULL) AS f_nation,
         bool_or(strlen(c_mktsegment) > 10) AS f_seg, bool_or(strlen(c_name) > 256) AS f_name,
         bool_or(strlen(c_address) > 40) AS f_addr, bool_or(strlen(c_phone) > 15) AS f_phone,
         bool_or(strlen(c_comment) > 8000) AS f_comment
  FROM customers GROUP BY c_custkey),
d AS (
  SELECT c_custkey, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM customers) GROUP BY c_custkey),
j AS (
  SELECT n.*, d.n_distinct,
         list_sort(list_filter([
           CASE WHEN n.c_custkey IS NULL THEN 'null_key' END,
           CASE WHEN d.n_distinct > 1 THEN 'duplicate_key' END,
           CASE WHEN f_nation THEN 'null_c_nationkey' END,
           CASE WHEN f_seg THEN 'too_long_c_mktsegment' END,
           CASE WHEN f_name THEN 'too_long_c_name' END,
           CASE WHEN f_addr THEN 'too_long_c_address' END,
           CASE WHEN f_phone THEN 'too_long_c_phone' END,
           CASE WHEN f_comment THEN 'too_long_c_comment' END], lambda x: x IS NOT NULL)) AS reasons
  FROM n JOIN d ON n.c_custkey IS NOT DISTINCT FROM d.c_custkey)
SELECT c_custkey, CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'rejected' END AS status, reasons,
       n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct
FROM j
