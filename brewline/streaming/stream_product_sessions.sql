-- Each key's runs of records without a pause of more than five minutes.
WITH paused AS (
    SELECT rec_key, rec_time, calories,
        epoch_ms(rec_time) - lag(epoch_ms(rec_time)) OVER (PARTITION BY rec_key ORDER BY rec_time)
            AS pause
    FROM typed_drinks_info
    WHERE rec_key IS NOT NULL AND payload IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 300000) OVER (PARTITION BY rec_key ORDER BY rec_time) AS burst
    FROM paused
)
SELECT rec_key, min(rec_time) AS first_time, max(rec_time) AS last_time, count(*) AS records,
    max(calories) AS max_calories
FROM numbered
GROUP BY rec_key, burst
