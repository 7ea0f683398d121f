-- Every drink and nutrition record of one key within five minutes.
SELECT d.rec_offset AS drink_offset, n.rec_offset AS nutrition_offset, rec_key,
    greatest(d.rec_time, n.rec_time) AS pair_time,
    epoch_ms(n.rec_time) - epoch_ms(d.rec_time) AS lag_ms,
    d.product_name || '_' || epoch_ms(pair_time) AS join_id
FROM typed_drinks_info AS d JOIN nutrition_info AS n USING (rec_key)
WHERE d.payload IS NOT NULL AND n.payload IS NOT NULL
    AND abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)) <= 300000
