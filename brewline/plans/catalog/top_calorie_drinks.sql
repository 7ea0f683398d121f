-- The ten most caloric names per milk category and size.
WITH heaviest AS (
    SELECT
        CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END
            AS category,
        size, id, product_name, calories
    FROM coffee_products
    WHERE product_name IS NOT NULL AND calories IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY category, size, product_name ORDER BY calories DESC, id
    ) = 1
)
SELECT category, size,
    row_number() OVER (PARTITION BY category, size ORDER BY calories DESC, id)::INTEGER AS place,
    id, product_name, calories
FROM heaviest
QUALIFY place <= 10
