SELECT NULL::BIGINT AS c_custkey, NULL::VARCHAR AS column_name, NULL::BIGINT AS chunks, NULL::BIGINT AS stored_bytes, NULL::BIGINT AS total_bytes, NULL::VARCHAR[] AS problems WHERE false
