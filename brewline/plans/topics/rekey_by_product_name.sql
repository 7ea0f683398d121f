-- Every drink that names its product, under that name.
WITH records AS (
    SELECT 'product_topic' AS source_table, * FROM typed_product_topic
    UNION ALL SELECT 'drinks_info' AS source_table, * FROM typed_drinks_info
)
SELECT source_table, rec_offset, product_name AS rec_key, records.rec_key AS old_key,
    CASE
        WHEN old_key IS NULL THEN 'added' WHEN old_key = product_name THEN 'same' ELSE 'replaced'
    END AS key_change,
    payload, rec_time
FROM records
WHERE product_name IS NOT NULL
