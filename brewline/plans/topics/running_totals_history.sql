-- The value of each total after each record that feeds it.
SELECT 'high_calorie_count' AS topic, rec_offset AS source_offset, 'total' AS rec_key,
    (count(*) OVER (ORDER BY rec_offset))::VARCHAR AS payload
FROM typed_product_topic WHERE milk IS NOT NULL AND calories > 200
UNION ALL
SELECT 'no_milk_calories_sum', rec_offset, 'total',
    (sum(calories) OVER (ORDER BY rec_offset))::VARCHAR
FROM typed_product_topic WHERE milk = 0 AND calories IS NOT NULL
