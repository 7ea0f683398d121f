-- The pairs of two records that both arrived within ten minutes of their topic's stream time.
WITH d AS (
    SELECT * FROM drinks_info
    QUALIFY epoch_ms(rec_time) >= max(epoch_ms(rec_time)) OVER (ORDER BY rec_offset) - 600000
), n AS (
    SELECT * FROM nutrition_info
    QUALIFY epoch_ms(rec_time) >= max(epoch_ms(rec_time)) OVER (ORDER BY rec_offset) - 600000
)
SELECT d.rec_offset AS drink_offset, n.rec_offset AS nutrition_offset, rec_key,
    greatest(d.rec_time, n.rec_time) AS pair_time
FROM d JOIN n USING (rec_key)
WHERE d.payload IS NOT NULL AND n.payload IS NOT NULL
    AND abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)) <= 300000
