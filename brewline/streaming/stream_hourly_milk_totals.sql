-- Counts and calories per hour and milk category.
SELECT to_timestamp(floor(epoch(rec_time) / 3600) * 3600) AS hour_start,
    CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category,
    count(*) AS drinks, count(*) FILTER (calories > 200) AS over_200,
    sum(calories)::BIGINT AS total_calories
FROM typed_drinks_info
WHERE milk IS NOT NULL AND calories IS NOT NULL
GROUP BY ALL
