-- The first 15 fields of every data line as text; a missing one is empty.
WITH split AS (
    SELECT line_id, [
        CASE WHEN raw LIKE '"%'
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE raw
        END
        FOR raw IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS fields
    FROM product_csv
    WHERE line_no <> 1
)
SELECT line_id,
    coalesce(fields[1], '') AS product_name,
    coalesce(fields[2], '') AS size,
    coalesce(fields[3], '') AS milk,
    coalesce(fields[4], '') AS whip,
    coalesce(fields[5], '') AS serv_size_m_l,
    coalesce(fields[6], '') AS calories,
    coalesce(fields[7], '') AS total_fat_g,
    coalesce(fields[8], '') AS saturated_fat_g,
    coalesce(fields[9], '') AS trans_fat_g,
    coalesce(fields[10], '') AS cholesterol_mg,
    coalesce(fields[11], '') AS sodium_mg,
    coalesce(fields[12], '') AS total_carbs_g,
    coalesce(fields[13], '') AS fiber_g,
    coalesce(fields[14], '') AS sugar_g,
    coalesce(fields[15], '') AS caffeine_mg
FROM split
