-- The records without a partner within five minutes, and why.
WITH records AS (
    SELECT 'drinks_info' AS source_table, * FROM drinks_info
    UNION ALL SELECT 'nutrition_info' AS source_table, * FROM nutrition_info
), measured AS (
    SELECT r.source_table, r.rec_offset, r.rec_key, r.payload IS NULL AS deletion,
        min(abs(epoch_ms(r.rec_time) - epoch_ms(other.rec_time))) AS gap
    FROM records AS r LEFT JOIN records AS other ON r.rec_key = other.rec_key
        AND r.source_table <> other.source_table AND other.payload IS NOT NULL
    GROUP BY ALL
)
SELECT source_table, rec_offset, rec_key,
    CASE
        WHEN rec_key IS NULL THEN 'null_key' WHEN deletion THEN 'null_payload'
        WHEN gap IS NULL THEN 'unknown_key' WHEN gap > 300000 THEN 'outside_window'
    END AS reason,
    CASE WHEN reason = 'outside_window' THEN gap END AS nearest_gap_ms
FROM measured
WHERE reason IS NOT NULL
