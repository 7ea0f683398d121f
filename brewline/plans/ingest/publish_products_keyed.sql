-- Every product as a six-field drink under its name.
SELECT 'coffee_products' AS topic, product_name AS rec_key,
    json_object(
        'product_name', product_name, 'size', size,
        'milk', coalesce(milk, 0), 'whip', coalesce(whip, 0),
        'serv_size_m_l', coalesce(serv_size_m_l, 0), 'calories', coalesce(calories, 0)
    )::VARCHAR AS payload
FROM coffee_products
