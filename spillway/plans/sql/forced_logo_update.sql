WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
lib AS (SELECT blob_binary FROM blob_library WHERE id = 1),
logos AS (
  SELECT c_custkey, 'c_companylogo' AS column_name, 'lob' AS placement,
         CASE WHEN c_custkey <= 20 AND c_custkey % 2 = 0 AND EXISTS (SELECT 1 FROM lib)
              THEN (SELECT blob_binary FROM lib) ELSE c_companylogo END AS v
  FROM clean),
mv AS (SELECT * FROM logos WHERE v IS NOT NULL)
SELECT c_custkey, seq, total_bytes, data FROM (SELECT c_custkey, column_name, placement, seq::INTEGER AS seq, octet_length(v)::BIGINT AS total_bytes,
       unhex(substring(hex(v), (seq - 1) * 16000 + 1, 16000)) AS data
FROM mv, range(1, greatest(1, ceil(octet_length(v) / 8000.0))::BIGINT + 1) t(seq))
