-- Each drink with the last nutrition record of its key, unless that is a deletion.
WITH versions AS (
    SELECT * FROM typed_nutrition_info
    WHERE is_object OR payload IS NULL
    QUALIFY rec_offset = max(rec_offset) OVER (PARTITION BY rec_key, rec_time)
)
SELECT d.rec_offset AS drink_offset, d.rec_key,
    CASE WHEN is_object THEN n.rec_offset END AS nutrition_offset,
    CASE WHEN is_object THEN epoch_ms(d.rec_time) - epoch_ms(n.rec_time) END AS age_ms,
    total_fat_g, sugar_g, caffeine_mg
FROM drinks_info AS d
ASOF LEFT JOIN versions AS n ON d.rec_key = n.rec_key AND d.rec_time >= n.rec_time
WHERE d.payload IS NOT NULL
