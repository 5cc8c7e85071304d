WITH d AS (SELECT DISTINCT * FROM customers),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1))
SELECT sha256(c_companylogo) AS logo_sha256, octet_length(c_companylogo)::BIGINT AS logo_bytes, count(*) AS customers,
       (SELECT min(id) FROM blob_library WHERE blob_binary = c_companylogo) AS library_id, c_companylogo AS data
FROM clean WHERE c_companylogo IS NOT NULL
GROUP BY c_companylogo
