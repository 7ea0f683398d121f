-- The count of drinks over 200 kcal and the calories of all drinks without milk.
SELECT 'high_calorie_count' AS topic, 'total' AS rec_key, count(*)::VARCHAR AS payload
FROM typed_product_topic WHERE milk IS NOT NULL AND calories > 200 HAVING count(*) > 0
UNION ALL
SELECT 'no_milk_calories_sum', 'total', sum(calories)::VARCHAR
FROM typed_product_topic WHERE milk = 0 HAVING count(calories) > 0
