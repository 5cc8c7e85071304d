WITH d AS (SELECT DISTINCT * FROM customers),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1)),
win AS (
  SELECT c_custkey, update_id, binary_value FROM customer_updates
  WHERE column_name = 'c_companylogo' AND update_id IN (SELECT update_id FROM update_arrivals)
  QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, update_id DESC) = 1),
now AS (
  SELECT c.c_custkey, win.update_id, CASE WHEN win.update_id IS NULL THEN c.c_companylogo ELSE win.binary_value END AS logo
  FROM clean c LEFT JOIN win USING (c_custkey))
SELECT c_custkey, CAST(octet_length(logo) AS BIGINT) AS logo_bytes, sha256(logo) AS logo_sha256, update_id FROM now
