-- The input records that aren't objects, or lack a field that their job needs.
WITH records AS (
    SELECT 'product_topic' AS source_table, * FROM typed_product_topic
    UNION ALL SELECT 'drinks_info' AS source_table, * FROM typed_drinks_info
    UNION ALL SELECT 'nutrition_info' AS source_table, * FROM typed_nutrition_info
), judged AS (
    SELECT *, CASE
        WHEN NOT is_object THEN NULL
        WHEN source_table = 'product_topic' AND milk IS NULL THEN 'milk'
        WHEN source_table <> 'nutrition_info' AND calories IS NULL THEN 'calories'
        WHEN source_table = 'drinks_info' AND product_name IS NULL THEN 'product_name'
    END AS field_name
    FROM records
)
SELECT source_table, rec_offset, rec_key, payload,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN NOT is_object THEN 'not_object'
        WHEN list_position(names, field_name) IS NULL THEN 'missing_field'
        WHEN kinds[list_position(names, field_name)] = 'null' THEN 'null_field'
        ELSE 'unreadable_field'
    END AS reason,
    field_name
FROM judged
WHERE NOT is_object OR field_name IS NOT NULL
