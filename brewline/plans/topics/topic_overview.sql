-- The size and the span of every topic.
SELECT topic, count(*) AS records, count(DISTINCT rec_key) AS distinct_keys,
    count(*) - count(rec_key) AS null_keys, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(rec_offset) AS first_offset, max(rec_offset) AS last_offset,
    min(rec_time) AS first_time, max(rec_time) AS last_time
FROM (
    FROM product_topic UNION ALL FROM drinks_info
    UNION ALL FROM nutrition_info UNION ALL FROM downstream_topics
)
GROUP BY topic
