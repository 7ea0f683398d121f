-- How many objects of each input topic carry each field with each JSON type.
WITH records AS (
    SELECT 'product_topic' AS source_table, * FROM typed_product_topic
    UNION ALL SELECT 'drinks_info' AS source_table, * FROM typed_drinks_info
    UNION ALL SELECT 'nutrition_info' AS source_table, * FROM typed_nutrition_info
), members AS (
    SELECT source_table, rec_time, objects, unnest(names) AS field_name, unnest(kinds) AS json_type
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source_table) AS objects FROM records WHERE is_object
    )
)
SELECT source_table, field_name, json_type, count(*) AS records, count(*) / max(objects) AS share,
    min(rec_time) AS first_time, max(rec_time) AS last_time
FROM members
GROUP BY ALL
