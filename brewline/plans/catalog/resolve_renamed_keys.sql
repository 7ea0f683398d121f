-- Where the renames of each key end, found by walking back from the names that have none.
WITH RECURSIVE renames AS (
    SELECT rec_key AS old_key, last(product_name ORDER BY rec_time, rec_offset) AS next_name
    FROM typed_drinks_info
    WHERE rec_key <> '' AND product_name <> '' AND rec_key <> product_name
    GROUP BY ALL
), ending AS (
    SELECT old_key, next_name AS final_name, 1 AS hops FROM renames
    WHERE next_name NOT IN (SELECT old_key FROM renames)
    UNION ALL
    SELECT renames.old_key, final_name, hops + 1
    FROM renames JOIN ending ON renames.next_name = ending.old_key
)
SELECT old_key, next_name, final_name, hops, final_name IS NULL AS circular
FROM renames LEFT JOIN ending USING (old_key)
