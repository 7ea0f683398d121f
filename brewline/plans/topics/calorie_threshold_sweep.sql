-- Per milk category, the drinks below, at and above each threshold.
SELECT CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category,
    threshold::INTEGER AS threshold,
    count(*) FILTER (calories < threshold) AS drinks_below,
    count(*) FILTER (calories = threshold) AS drinks_at,
    count(*) FILTER (calories > threshold) AS drinks_above,
    drinks_above / count(*) AS share_above
FROM typed_product_topic, generate_series(0, 600, 10) AS thresholds (threshold)
WHERE milk IS NOT NULL AND calories IS NOT NULL
GROUP BY category, threshold
