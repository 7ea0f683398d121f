-- Totals per milk category over the last record of each variant.
WITH variants AS (
    SELECT milk, arg_max(calories, rec_offset) AS calories
    FROM typed_product_topic
    WHERE product_name IS NOT NULL AND size IS NOT NULL AND milk IS NOT NULL AND whip IS NOT NULL
        AND calories IS NOT NULL
    GROUP BY product_name, size, milk, whip
)
SELECT CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category,
    count(*) AS variants, count(*) FILTER (calories > 200) AS over_200,
    sum(calories)::BIGINT AS total_calories
FROM variants
GROUP BY ALL
