-- The drinks over 200 kcal, each in the topic of its milk.
SELECT rec_offset,
    CASE milk
        WHEN 0 THEN 'no_milk_drinks' WHEN 5 THEN 'coconut_milk_drinks' ELSE 'other_milk_drinks'
    END AS topic,
    rec_key, payload, rec_time
FROM typed_product_topic
WHERE milk IS NOT NULL AND calories > 200
