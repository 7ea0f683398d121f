-- Every product record with its readable fields and the names of its other fields.
SELECT rec_offset, rec_key,
    CASE WHEN payload IS NULL THEN 'deleted' WHEN is_object THEN 'object' ELSE 'broken' END
        AS status,
    product_name, size, milk, whip, serv_size_m_l, calories, total_fat_g, saturated_fat_g,
    trans_fat_g, cholesterol_mg, sodium_mg, total_carbs_g, fiber_g, sugar_g, caffeine_mg,
    CASE WHEN is_object THEN coalesce(array_to_string([name FOR name IN names IF name NOT IN (
        'product_name', 'size', 'milk', 'whip', 'serv_size_m_l', 'calories', 'total_fat_g',
        'saturated_fat_g', 'trans_fat_g', 'cholesterol_mg', 'sodium_mg', 'total_carbs_g',
        'fiber_g', 'sugar_g', 'caffeine_mg'
    )], ','), '') END AS unknown_fields
FROM typed_product_topic
