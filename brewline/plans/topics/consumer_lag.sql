-- The records beyond each reader's last commit.
WITH positions AS (
    SELECT consumer, topic, arg_max(next_offset, commit_id) AS next_offset,
        max(next_offset) AS furthest
    FROM consumer_offsets
    GROUP BY ALL
), records AS (
    FROM product_topic UNION ALL FROM drinks_info
    UNION ALL FROM nutrition_info UNION ALL FROM downstream_topics
)
SELECT consumer, p.topic, next_offset, count(rec_offset) AS unread, min(rec_time) AS oldest_unread,
    count(*) FILTER (rec_offset < furthest) AS read_again
FROM positions AS p LEFT JOIN records AS r ON p.topic = r.topic AND rec_offset >= next_offset
GROUP BY ALL
