-- The drinks over 200 kcal in their milk topics, and the final value of both totals.
WITH drinks AS (
    SELECT * FROM typed_product_topic WHERE milk IS NOT NULL AND calories IS NOT NULL
)
SELECT
    CASE milk
        WHEN 0 THEN 'no_milk_drinks' WHEN 5 THEN 'coconut_milk_drinks' ELSE 'other_milk_drinks'
    END AS topic,
    rec_offset AS source_offset, rec_key, payload
FROM drinks WHERE calories > 200
UNION ALL
SELECT 'high_calorie_count', NULL, 'total', count(*)::VARCHAR
FROM drinks WHERE calories > 200 HAVING count(*) > 0
UNION ALL
SELECT 'no_milk_calories_sum', NULL, 'total', sum(calories)::VARCHAR
FROM drinks WHERE milk = 0 HAVING count(*) > 0
