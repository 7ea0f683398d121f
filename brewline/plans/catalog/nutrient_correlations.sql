-- Each two fields are correlated, by value and by rank, over the rows in which both are finite.
WITH fields AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT [
        'serv_size_m_l', 'calories', 'total_fat_g', 'saturated_fat_g', 'trans_fat_g',
        'cholesterol_mg', 'sodium_mg', 'total_carbs_g', 'fiber_g', 'sugar_g', 'caffeine_mg'
    ] AS names)
), cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id, product_name, size, milk, whip))::DOUBLE FROM coffee_products)
    UNPIVOT (amount FOR name IN (COLUMNS(* EXCLUDE (id))))
    WHERE isfinite(amount)
), ranked AS (
    SELECT a.name AS field_a, b.name AS field_b, a.amount AS x, b.amount AS y,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM cells AS a JOIN cells AS b USING (id)
    WINDOW by_x AS (PARTITION BY a.name, b.name ORDER BY a.amount),
        by_y AS (PARTITION BY a.name, b.name ORDER BY b.amount)
)
SELECT a.name AS field_a, b.name AS field_b, count(x) AS products,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM fields AS a
JOIN fields AS b ON a.place < b.place
LEFT JOIN ranked ON ranked.field_a = a.name AND ranked.field_b = b.name
GROUP BY a.name, b.name
