WITH states AS (
  SELECT * FROM (VALUES ('null'), ('empty'), ('placeholder'), ('picture')) s(logo_state)),
t AS (
  SELECT CASE WHEN c_companylogo IS NULL THEN 'null'
              WHEN octet_length(c_companylogo) = 0 THEN 'empty'
              WHEN c_companylogo = '\x00'::BLOB THEN 'placeholder'
              ELSE 'picture' END AS logo_state,
         coalesce(octet_length(c_companylogo), 0) AS n
  FROM customers)
SELECT s.logo_state, count(t.logo_state)::BIGINT AS rows, coalesce(sum(t.n), 0)::BIGINT AS bytes
FROM states s LEFT JOIN t ON s.logo_state = t.logo_state
GROUP BY s.logo_state
