-- Names that are one edit apart. DuckDB's edit distance counts bytes, so the edits are spelt out.
WITH names AS (
    SELECT product_name AS name, count(*) AS bearers FROM coffee_products
    WHERE product_name <> ''
    GROUP BY ALL
), shortened AS (
    SELECT name, bearers, place, substr(name, 1, place - 1) || substr(name, place + 1) AS rest
    FROM names, generate_series(1, length(name)) AS places (place)
), similar_names AS (
    SELECT a.name AS name_a, b.name AS name_b, a.bearers AS rows_a, b.bearers AS rows_b
    FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION
    SELECT a.name, b.name, a.bearers, b.bearers FROM shortened AS a JOIN names AS b ON rest = b.name
    UNION
    SELECT a.name, b.name, a.bearers, b.bearers FROM names AS a JOIN shortened AS b ON rest = a.name
)
SELECT * FROM similar_names WHERE name_a < name_b
