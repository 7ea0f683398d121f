-- The products over 200 kcal per milk category.
SELECT CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category,
    count(*) FILTER (calories > 200) AS products
FROM coffee_products
GROUP BY ALL
HAVING products > 0
