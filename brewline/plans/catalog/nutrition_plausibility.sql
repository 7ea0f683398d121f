-- Each product with each rule that it breaks.
WITH judged AS (
    SELECT id, product_name,
        coalesce(trim(product_name, ' '), '') = '' AS no_name,
        milk NOT BETWEEN 0 AND 5 AS unknown_milk,
        whip NOT IN (0, 1) AS unknown_whip,
        serv_size_m_l <= 0 AS no_volume,
        list_bool_or([amount < 0 OR NOT isfinite(amount) FOR amount IN [
            calories, total_fat_g, saturated_fat_g, trans_fat_g, cholesterol_mg,
            sodium_mg, total_carbs_g, fiber_g, sugar_g, caffeine_mg
        ]]) AS bad_amount,
        isfinite(total_fat_g) AND list_bool_or(
            [isfinite(part) AND part > total_fat_g FOR part IN [saturated_fat_g, trans_fat_g]]
        ) AS fat_exceeds_total,
        isfinite(total_carbs_g) AND list_bool_or(
            [isfinite(part) AND part > total_carbs_g FOR part IN [sugar_g, fiber_g]]
        ) AS carbs_exceed_total
    FROM coffee_products
)
SELECT id, problem, product_name
FROM judged UNPIVOT (broken FOR problem IN (COLUMNS(* EXCLUDE (id, product_name))))
WHERE broken
