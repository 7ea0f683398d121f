-- Per milk category, the products over 200 kcal against the records that routing writes.
WITH heavy AS (
    SELECT milk, true AS in_table FROM coffee_products WHERE calories > 200
    UNION ALL
    SELECT milk, false FROM typed_product_topic WHERE calories > 200 AND milk IS NOT NULL
)
SELECT CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category,
    count(*) FILTER (in_table) AS expected,
    count(*) FILTER (NOT in_table) AS actual,
    actual - expected AS difference,
    actual = expected AS agrees
FROM heavy
GROUP BY category
