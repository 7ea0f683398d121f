-- The records that are recent, unread or the current value of their key.
WITH records AS (
    FROM product_topic UNION ALL FROM drinks_info UNION ALL FROM nutrition_info
    UNION ALL FROM downstream_topics
), slowest AS (
    SELECT topic, min(next_offset) AS unread_from
    FROM (
        SELECT consumer, topic, arg_max(next_offset, commit_id) AS next_offset
        FROM consumer_offsets
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT topic, rec_offset, rec_key, payload, rec_time,
    CASE
        WHEN rec_time >= max(rec_time) OVER (PARTITION BY topic) - INTERVAL 168 HOUR THEN 'recent'
        WHEN rec_offset >= unread_from THEN 'unread'
        WHEN topic IN ('complete-drinks-info', 'high_calorie_count', 'no_milk_calories_sum')
            AND rec_key IS NOT NULL
            AND rec_offset = max(rec_offset) OVER (PARTITION BY topic, rec_key) THEN 'current'
    END AS kept_as
FROM records LEFT JOIN slowest USING (topic)
QUALIFY kept_as IS NOT NULL
