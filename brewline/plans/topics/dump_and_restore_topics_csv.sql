-- Every record comes back as it was.
SELECT 'product_topic' AS source_table, * FROM product_topic
UNION ALL SELECT 'drinks_info', * FROM drinks_info
UNION ALL SELECT 'nutrition_info', * FROM nutrition_info
