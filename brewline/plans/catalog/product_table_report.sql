-- All products, those over 200 kcal, and the latter per milk category.
SELECT 1 AS report_line, 'all_products' AS measure, count(*) AS products FROM coffee_products
UNION ALL
SELECT 2, 'over_200', count(*) FROM coffee_products WHERE calories > 200
UNION ALL
SELECT (2 + row_number() OVER (ORDER BY category))::INTEGER, category, count(*)
FROM (
    SELECT
        CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END
            AS category
    FROM coffee_products
    WHERE calories > 200
)
GROUP BY category
