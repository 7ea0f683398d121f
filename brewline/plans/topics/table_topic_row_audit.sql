-- The drinks that the table and its topic hold a different number of times.
WITH drinks AS (
    SELECT product_name, size, milk, whip, serv_size_m_l, calories, false AS in_table
    FROM typed_product_topic
    WHERE is_object
    UNION ALL
    SELECT product_name, size, coalesce(milk, 0), coalesce(whip, 0), coalesce(serv_size_m_l, 0),
        coalesce(calories, 0), true
    FROM coffee_products
)
SELECT product_name, size, milk, whip, serv_size_m_l, calories,
    count(*) FILTER (in_table) AS table_rows,
    count(*) FILTER (NOT in_table) AS topic_records,
    CASE
        WHEN topic_records = 0 THEN 'missing' WHEN table_rows = 0 THEN 'unexpected'
        WHEN topic_records < table_rows THEN 'too_few' ELSE 'too_many'
    END AS finding
FROM drinks
GROUP BY product_name, size, milk, whip, serv_size_m_l, calories
HAVING table_rows <> topic_records
