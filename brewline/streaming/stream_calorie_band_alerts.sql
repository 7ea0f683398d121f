-- The records that are on another side of 200 kcal than their variant's previous one.
SELECT rec_offset, product_name, size, milk, whip,
    lag(calories) OVER (
        PARTITION BY product_name, size, milk, whip ORDER BY rec_offset
    ) AS old_calories,
    calories AS new_calories,
    if(calories >= 200, 'high', 'low') AS new_band
FROM typed_drinks_info
WHERE product_name IS NOT NULL AND size IS NOT NULL AND milk IS NOT NULL AND whip IS NOT NULL
    AND calories IS NOT NULL
QUALIFY (old_calories >= 200) <> (calories >= 200)
