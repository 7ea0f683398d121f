-- The records sent more than ten minutes before one that arrived earlier.
WITH records AS (
    SELECT 'drinks_info' AS source_table, * FROM drinks_info
    UNION ALL SELECT 'nutrition_info' AS source_table, * FROM nutrition_info
)
SELECT source_table, rec_offset, rec_key, rec_time,
    max(rec_time) OVER (PARTITION BY source_table ORDER BY rec_offset) AS stream_time,
    epoch_ms(stream_time) - epoch_ms(rec_time) AS late_ms
FROM records
QUALIFY late_ms > 600000
