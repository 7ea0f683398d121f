-- Counts and moments of each product field; texts are measured by their length.
WITH cells AS (
    SELECT column_name, text, length(text)::DOUBLE AS number
    FROM (SELECT product_name, size FROM coffee_products)
        UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT column_name, '', number
    FROM (SELECT COLUMNS(* EXCLUDE (id, product_name, size))::DOUBLE FROM coffee_products)
        UNPIVOT (number FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(number)
)
SELECT column_name,
    (SELECT count(*) FROM coffee_products) - count(number) AS missing,
    count(number) AS present,
    count(DISTINCT (text, number)) FILTER (number IS NOT NULL) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, stddev_pop(number) AS spread
FROM (SELECT column_name FROM (DESCRIBE coffee_products) WHERE column_name <> 'id')
LEFT JOIN cells USING (column_name)
GROUP BY column_name
