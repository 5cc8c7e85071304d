WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
l AS (SELECT c_custkey, c_companylogo AS v, octet_length(c_companylogo) AS total FROM clean
      WHERE c_companylogo IS NOT NULL)
SELECT c_custkey, seq::INTEGER AS seq,
       octet_length(unhex(substring(hex(v), (seq - 1) * 16000 + 1, 16000)))::INTEGER AS chunk_bytes,
       total::BIGINT AS total_bytes, unhex(substring(hex(v), (seq - 1) * 16000 + 1, 16000)) AS data
FROM l, range(1, greatest(1, ceil(total / 8000.0))::BIGINT + 1) t(seq)
