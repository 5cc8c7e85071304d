WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) = 1),
bad AS (SELECT c_custkey FROM d GROUP BY c_custkey HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE c_custkey IN (SELECT c_custkey FROM k)),
pic AS (SELECT blob_binary FROM blob_library WHERE id = 2 AND blob_binary IS NOT NULL),
n AS (SELECT count(*) AS n FROM customers),
loaded AS (
  SELECT c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_acctbal, c_comment,
         pic.blob_binary AS c_companylogo
  FROM clean, pic
  WHERE c_custkey BETWEEN 1 AND (SELECT n FROM n))
SELECT * FROM loaded
