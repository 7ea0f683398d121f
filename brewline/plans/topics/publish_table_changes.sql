-- Each variant's newest table row as a drink, unless the topic's last record of it says the same.
WITH published AS (
    SELECT id, product_name, size, coalesce(milk, 0) AS milk, coalesce(whip, 0) AS whip,
        coalesce(serv_size_m_l, 0) AS serv_size_m_l, coalesce(calories, 0) AS calories
    FROM coffee_products
    WHERE product_name IS NOT NULL AND size IS NOT NULL
), changes AS (
    SELECT * EXCLUDE (id) FROM published
    QUALIFY id = max(id) OVER (PARTITION BY product_name, size, milk, whip)
    EXCEPT
    SELECT product_name, size, milk, whip, serv_size_m_l, calories FROM typed_product_topic
    WHERE serv_size_m_l IS NOT NULL AND calories IS NOT NULL
    QUALIFY rec_offset = max(rec_offset) OVER (PARTITION BY product_name, size, milk, whip)
)
SELECT 'coffee_products' AS topic, product_name AS rec_key, to_json(changes)::VARCHAR AS payload
FROM changes
