-- Calorie figures for every subset of milk category, size and whip.
SELECT grouping(category, size, whip)::INTEGER AS rolled_up, category, size, whip,
    count(*) AS products,
    count(*) FILTER (calories > 200) AS over_200,
    sum(calories)::BIGINT AS total_calories,
    avg(calories) AS mean_calories,
    max(calories) AS max_calories
FROM (
    SELECT *,
        CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category
    FROM coffee_products
)
GROUP BY CUBE (category, size, whip)
HAVING count(*) > 0
