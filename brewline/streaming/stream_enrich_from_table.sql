-- Every drink object with the newest product row of its variant.
WITH newest AS (
    SELECT * FROM coffee_products
    QUALIFY id = max(id) OVER (PARTITION BY product_name, size, milk, whip)
)
SELECT rec_offset, product_name, d.calories, p.id IS NOT NULL AS listed, p.id AS product_id,
    p.calories AS listed_calories, p.total_fat_g, p.sugar_g, p.caffeine_mg
FROM typed_drinks_info AS d LEFT JOIN newest AS p USING (product_name, size, milk, whip)
WHERE is_object
