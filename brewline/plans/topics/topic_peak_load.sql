-- The fullest window that ends at a record, per topic, day and window length.
WITH records AS (
    SELECT topic, rec_time, epoch_us(rec_time) AS sent, coalesce(strlen(payload), 0) AS bytes
    FROM (
        FROM product_topic UNION ALL FROM drinks_info UNION ALL FROM nutrition_info
        UNION ALL FROM downstream_topics
    )
), windows AS (
    SELECT topic, rec_time, sent, 30 AS window_seconds,
        count(*) OVER span AS held, sum(bytes) OVER span AS held_bytes
    FROM records
    WINDOW span AS (PARTITION BY topic ORDER BY sent RANGE 30000000 PRECEDING)
    UNION ALL
    SELECT topic, rec_time, sent, 600, count(*) OVER span, sum(bytes) OVER span
    FROM records
    WINDOW span AS (PARTITION BY topic ORDER BY sent RANGE 600000000 PRECEDING)
)
SELECT topic, make_timestamp(sent)::DATE AS rec_date, window_seconds, max(held) AS peak_records,
    first(rec_time ORDER BY held DESC, sent) AS peak_time, max(held_bytes)::BIGINT AS peak_bytes
FROM windows
GROUP BY ALL
