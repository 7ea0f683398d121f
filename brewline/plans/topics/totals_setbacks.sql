-- The updates of a total that are lower than the one before.
SELECT topic, rec_offset,
    lag(rec_offset) OVER arrival AS previous_offset,
    lag(total) OVER arrival AS old_total,
    total AS new_total,
    CASE
        WHEN rec_time < lag(rec_time) OVER arrival THEN 'replay'
        WHEN total < 0 AND old_total >= 0 THEN 'overflow'
        ELSE 'reset'
    END AS cause
FROM (
    SELECT *, try_cast(payload AS BIGINT) AS total FROM downstream_topics
    WHERE topic IN ('high_calorie_count', 'no_milk_calories_sum')
        AND regexp_full_match(payload, '-?[0-9]{1,18}')
)
WINDOW arrival AS (PARTITION BY topic ORDER BY rec_offset)
QUALIFY new_total < old_total
