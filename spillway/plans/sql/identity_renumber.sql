SELECT (1 + (row_number() OVER (ORDER BY id) - 1) * 1)::BIGINT AS new_id, id, c1, c2 FROM wide_rows
