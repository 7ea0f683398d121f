-- The groups of names that keys and payloads link.
WITH RECURSIVE links AS (
    SELECT rec_key, product_name
    FROM (FROM typed_drinks_info UNION ALL FROM typed_nutrition_info)
    WHERE rec_key <> '' AND product_name <> '' AND rec_key <> product_name
), steps (here, there) AS (
    SELECT rec_key, product_name FROM links UNION SELECT product_name, rec_key FROM links
), reachable (alias_name, here) AS (
    SELECT here, here FROM steps
    UNION
    SELECT alias_name, there FROM reachable JOIN steps USING (here)
)
SELECT alias_name, min(here) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL
