-- For each withdrawn name and table, the rows that go and those that stay.
WITH withdrawn AS (
    SELECT rec_key AS name, rec_time AS withdrawn_at
    FROM drinks_info
    WHERE rec_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY rec_time DESC, rec_offset DESC) = 1
        AND payload IS NULL
), bearers AS (
    SELECT source_table, coalesce(rec_key, product_name) AS name,
        if(payload IS NULL, TIMESTAMPTZ 'infinity', rec_time) AS goes_from
    FROM (
        SELECT 'product_topic' AS source_table, * FROM typed_product_topic
        UNION ALL SELECT 'drinks_info', * FROM typed_drinks_info
        UNION ALL SELECT 'nutrition_info', * FROM typed_nutrition_info
        UNION ALL SELECT 'downstream_topics', * FROM typed_downstream_topics
    )
    UNION ALL SELECT 'coffee_products', product_name, TIMESTAMPTZ '-infinity' FROM coffee_products
)
SELECT name AS product_name, source_table, withdrawn_at,
    count(*) FILTER (goes_from <= withdrawn_at) AS removed,
    count(*) FILTER (goes_from > withdrawn_at) AS remaining
FROM (
    SELECT *, unnest(
        ['coffee_products', 'product_topic', 'drinks_info', 'nutrition_info', 'downstream_topics']
    ) AS source_table
    FROM withdrawn
)
LEFT JOIN bearers USING (name, source_table)
GROUP BY ALL
