-- The joined topic's counts at place 0, and its first five records.
WITH joined AS (
    SELECT * FROM downstream_topics WHERE topic = 'complete-drinks-info'
), committed AS (
    SELECT arg_max(next_offset, commit_id) AS next_offset FROM consumer_offsets
    WHERE consumer = 'joined_counter' AND topic = 'complete-drinks-info'
)
SELECT 0 AS place, count(*) AS records,
    count(*) FILTER (next_offset IS NULL OR rec_offset >= next_offset) AS new_records
FROM joined, committed
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY rec_offset)::INTEGER AS place, rec_offset, rec_key, payload
FROM joined
QUALIFY place <= 5
