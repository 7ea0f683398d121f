-- The records of the milk and calorie topics that the routing rules would put elsewhere.
SELECT topic, rec_offset, rec_key, milk, calories,
    CASE
        WHEN topic LIKE '%-calorie-drinks' AND calories >= 200 THEN 'high-calorie-drinks'
        WHEN topic LIKE '%-calorie-drinks' AND calories < 200 THEN 'low-calorie-drinks'
        WHEN milk IS NULL OR calories IS NULL THEN 'unreadable'
        WHEN calories <= 200 THEN 'none'
        WHEN milk = 0 THEN 'no_milk_drinks'
        WHEN milk = 5 THEN 'coconut_milk_drinks'
        ELSE 'other_milk_drinks'
    END AS belongs_in
FROM typed_downstream_topics
WHERE belongs_in <> topic AND topic IN (
    'no_milk_drinks', 'coconut_milk_drinks', 'other_milk_drinks',
    'high-calorie-drinks', 'low-calorie-drinks'
)
