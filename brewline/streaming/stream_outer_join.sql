-- Every drink with each nutrition record within five minutes, or once without any.
SELECT d.rec_offset AS drink_offset, n.rec_offset AS nutrition_offset, d.rec_key,
    d.rec_time AS drink_time, d.calories, n.sugar_g
FROM typed_drinks_info AS d
LEFT JOIN typed_nutrition_info AS n ON d.rec_key = n.rec_key AND n.payload IS NOT NULL
    AND abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)) <= 300000
WHERE d.payload IS NOT NULL
