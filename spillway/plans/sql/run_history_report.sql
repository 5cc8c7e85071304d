WITH r AS (
  SELECT id, name, num_of_rows, start_date, end_date,
         (floor(epoch_us(end_date) / 1000) - floor(epoch_us(start_date) / 1000))::BIGINT AS diff_ms
  FROM run_log)
SELECT id, name, num_of_rows, start_date, end_date, diff_ms,
       CASE WHEN diff_ms IS NULL THEN NULL
            ELSE replace(format('{:,}', diff_ms), ',', '.') || ' ms' END AS diff_text
FROM r ORDER BY id
