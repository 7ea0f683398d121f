-- The five most sent high-calorie products in each 24 hours that start on a sixth hour.
WITH counts AS (
    SELECT to_timestamp((floor(epoch(rec_time) / 21600) - steps_back) * 21600) AS window_start,
        product_name, count(*) AS drinks
    FROM typed_drinks_info, range(4) AS steps (steps_back)
    WHERE product_name IS NOT NULL AND calories >= 200
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY drinks DESC, product_name
    )::INTEGER AS place,
    product_name, drinks
FROM counts
QUALIFY place <= 5
