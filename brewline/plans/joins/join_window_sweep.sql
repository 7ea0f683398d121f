-- Pairs and matched records at five time bounds.
WITH d AS (
    SELECT * FROM drinks_info WHERE rec_key IS NOT NULL AND payload IS NOT NULL
), n AS (
    SELECT * FROM nutrition_info WHERE rec_key IS NOT NULL AND payload IS NOT NULL
), gaps AS (
    SELECT d.rec_offset AS drink, n.rec_offset AS nutrition,
        abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)) AS gap
    FROM d JOIN n USING (rec_key)
    WHERE gap <= 3600000
)
SELECT bound_seconds, count(gap) AS pairs,
    count(DISTINCT drink) AS matched_drinks, count(DISTINCT nutrition) AS matched_nutrition,
    (SELECT count(*) FROM d) - matched_drinks AS unmatched_drinks,
    (SELECT count(*) FROM n) - matched_nutrition AS unmatched_nutrition
FROM (VALUES (1), (60), (300), (900), (3600)) AS bounds (bound_seconds)
LEFT JOIN gaps ON gap <= bound_seconds * 1000
GROUP BY bound_seconds
