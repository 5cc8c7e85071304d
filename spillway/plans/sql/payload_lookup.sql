SELECT id, name, blob_binary, blob_string, octet_length(blob_binary)::BIGINT AS binary_bytes,
       sha256(blob_binary) AS binary_sha256, strlen(blob_string)::BIGINT AS string_bytes
FROM blob_library WHERE id = 1
