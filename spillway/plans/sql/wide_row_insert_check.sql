WITH w AS (
  SELECT id, c1, c2, coalesce(strlen(c1), 0) AS b1, coalesce(strlen(c2), 0) AS b2,
         8 + coalesce(strlen(c1), 0) + coalesce(strlen(c2), 0) AS width
  FROM wide_rows)
SELECT id, width::BIGINT AS width,
       CASE WHEN c1 IS NULL THEN 'null'
            WHEN width - (CASE WHEN b2 > b1 THEN b2 ELSE 0 END) > 8060 THEN 'overflow' ELSE 'inline' END AS c1_placement,
       CASE WHEN c2 IS NULL THEN 'null'
            WHEN width - (CASE WHEN b1 >= b2 THEN b1 ELSE 0 END) > 8060 THEN 'overflow' ELSE 'inline' END AS c2_placement
FROM w
