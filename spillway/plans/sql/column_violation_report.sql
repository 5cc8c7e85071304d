SELECT id, 'c1' AS column_name, 'not_null' AS rule, NULL::BIGINT AS value_bytes, NULL::INTEGER AS limit_bytes
FROM wide_rows WHERE c1 IS NULL
UNION ALL
SELECT id, 'c1', 'max_bytes', strlen(c1)::BIGINT, 256 FROM wide_rows WHERE strlen(c1) > 256
UNION ALL
SELECT id, 'c2', 'not_null', NULL::BIGINT, NULL::INTEGER FROM wide_rows WHERE c2 IS NULL
UNION ALL
SELECT id, 'c2', 'max_bytes', strlen(c2)::BIGINT, 8000 FROM wide_rows WHERE strlen(c2) > 8000
