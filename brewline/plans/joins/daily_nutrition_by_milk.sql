-- Daily means over the drinks, each with its nearest nutrition record within five minutes.
WITH nearest AS (
    SELECT d.rec_time, d.milk, d.calories, n.rec_offset AS partner, n.sugar_g, n.caffeine_mg
    FROM typed_drinks_info AS d
    LEFT JOIN typed_nutrition_info AS n ON d.rec_key = n.rec_key AND n.is_object
        AND abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)) <= 300000
    WHERE d.milk IS NOT NULL AND d.calories IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY d.rec_offset
        ORDER BY abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)), n.rec_offset DESC
    ) = 1
)
SELECT make_timestamp(epoch_us(rec_time))::DATE AS rec_date,
    CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS category,
    if(calories >= 200, 'high', 'low') AS band,
    count(*) AS drinks, count(partner) AS matched, avg(calories) AS mean_calories,
    avg(sugar_g) AS mean_sugar_g, avg(caffeine_mg) AS mean_caffeine_mg
FROM nearest
GROUP BY ALL
