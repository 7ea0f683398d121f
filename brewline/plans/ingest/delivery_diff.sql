-- The variants whose newest table row and last valid line differ, or that only one side has.
WITH stored AS (
    SELECT * FROM coffee_products
    QUALIFY id = max(id) OVER (PARTITION BY product_name, size, milk, whip)
), delivered AS (
    SELECT * FROM checked_lines
    WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_name, size, milk, whip)
), compared AS (
    SELECT product_name, size, milk, whip, id, line_id,
        p.calories AS old_calories, d.calories AS new_calories,
        concat_ws(',',
            if(p.serv_size_m_l IS DISTINCT FROM d.serv_size_m_l, 'serv_size_m_l', NULL),
            if(p.calories IS DISTINCT FROM d.calories, 'calories', NULL),
            if(p.total_fat_g IS DISTINCT FROM d.total_fat_g, 'total_fat_g', NULL),
            if(p.saturated_fat_g IS DISTINCT FROM d.saturated_fat_g, 'saturated_fat_g', NULL),
            if(p.trans_fat_g IS DISTINCT FROM d.trans_fat_g, 'trans_fat_g', NULL),
            if(p.cholesterol_mg IS DISTINCT FROM d.cholesterol_mg, 'cholesterol_mg', NULL),
            if(p.sodium_mg IS DISTINCT FROM d.sodium_mg, 'sodium_mg', NULL),
            if(p.total_carbs_g IS DISTINCT FROM d.total_carbs_g, 'total_carbs_g', NULL),
            if(p.fiber_g IS DISTINCT FROM d.fiber_g, 'fiber_g', NULL),
            if(p.sugar_g IS DISTINCT FROM d.sugar_g, 'sugar_g', NULL),
            if(p.caffeine_mg IS DISTINCT FROM d.caffeine_mg, 'caffeine_mg', NULL)
        ) AS differing
    FROM stored AS p FULL JOIN delivered AS d USING (product_name, size, milk, whip)
)
SELECT product_name, size, milk, whip,
    CASE WHEN id IS NULL THEN 'added' WHEN line_id IS NULL THEN 'removed' ELSE 'changed' END
        AS outcome,
    CASE WHEN outcome = 'changed' THEN differing END AS changed_fields,
    id, line_id, old_calories, new_calories
FROM compared
WHERE id IS NULL OR line_id IS NULL OR differing <> ''
