-- The product table after each variant's last valid line has been merged into it.
WITH delivered AS (
    SELECT * FROM checked_lines
    WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_name, size, milk, whip)
)
SELECT id, product_name, size, milk, whip,
    coalesce(d.serv_size_m_l, p.serv_size_m_l) AS serv_size_m_l,
    coalesce(d.calories, p.calories) AS calories,
    coalesce(d.total_fat_g, p.total_fat_g) AS total_fat_g,
    coalesce(d.saturated_fat_g, p.saturated_fat_g) AS saturated_fat_g,
    coalesce(d.trans_fat_g, p.trans_fat_g) AS trans_fat_g,
    coalesce(d.cholesterol_mg, p.cholesterol_mg) AS cholesterol_mg,
    coalesce(d.sodium_mg, p.sodium_mg) AS sodium_mg,
    coalesce(d.total_carbs_g, p.total_carbs_g) AS total_carbs_g,
    coalesce(d.fiber_g, p.fiber_g) AS fiber_g,
    coalesce(d.sugar_g, p.sugar_g) AS sugar_g,
    coalesce(d.caffeine_mg, p.caffeine_mg) AS caffeine_mg,
    CASE
        WHEN d.line_id IS NULL THEN 'kept'
        WHEN d.serv_size_m_l = p.serv_size_m_l
            AND d.calories = p.calories
            AND d.total_fat_g = p.total_fat_g
            AND d.saturated_fat_g = p.saturated_fat_g
            AND d.trans_fat_g = p.trans_fat_g
            AND d.cholesterol_mg = p.cholesterol_mg
            AND d.sodium_mg = p.sodium_mg
            AND d.total_carbs_g = p.total_carbs_g
            AND d.fiber_g = p.fiber_g
            AND d.sugar_g = p.sugar_g
            AND d.caffeine_mg = p.caffeine_mg THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM coffee_products AS p LEFT JOIN delivered AS d USING (product_name, size, milk, whip)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM coffee_products)
        + row_number() OVER (ORDER BY line_id) AS id,
    * EXCLUDE (line_id, file_name, line_no, line_text, reason, field_name),
    'inserted' AS outcome
FROM delivered ANTI JOIN coffee_products USING (product_name, size, milk, whip)
