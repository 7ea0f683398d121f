-- The change in calories between the milks of otherwise equal drinks.
WITH variants AS (
    SELECT product_name, size, whip, milk, arg_max(calories, id)::BIGINT AS calories
    FROM coffee_products
    WHERE calories IS NOT NULL AND milk BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT a.milk AS from_milk, b.milk AS to_milk, count(*) AS swaps,
    avg(b.calories - a.calories) AS mean_change,
    median(b.calories - a.calories) AS median_change,
    count(*) FILTER ((a.calories > 200) <> (b.calories > 200)) AS crossings
FROM variants AS a JOIN variants AS b USING (product_name, size, whip)
WHERE a.milk < b.milk
GROUP BY ALL
