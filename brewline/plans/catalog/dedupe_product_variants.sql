-- One best row for the copies of each variant.
WITH tidied AS (
    SELECT *, [
        regexp_replace(
            trim(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '),
            ' +', ' ', 'g'
        )
        FOR text IN [product_name, size]
    ] AS texts
    FROM coffee_products
)
SELECT max(id) AS id, arg_max(product_name, id) AS product_name, arg_max(size, id) AS size,
    milk, whip,
    arg_max(serv_size_m_l, id) AS serv_size_m_l,
    arg_max(calories, id) AS calories,
    arg_max(total_fat_g, id) AS total_fat_g,
    arg_max(saturated_fat_g, id) AS saturated_fat_g,
    arg_max(trans_fat_g, id) AS trans_fat_g,
    arg_max(cholesterol_mg, id) AS cholesterol_mg,
    arg_max(sodium_mg, id) AS sodium_mg,
    arg_max(total_carbs_g, id) AS total_carbs_g,
    arg_max(fiber_g, id) AS fiber_g,
    arg_max(sugar_g, id) AS sugar_g,
    arg_max(caffeine_mg, id) AS caffeine_mg,
    count(*) AS copies,
    count(DISTINCT calories) > 1 AS calories_conflict
FROM tidied
GROUP BY texts, milk, whip,
    if(texts[1] <> '' AND texts[2] IS NOT NULL AND milk IS NOT NULL AND whip IS NOT NULL, NULL, id)
