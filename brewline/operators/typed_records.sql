-- The records of one table with the names and types of their members and their readable fields.
WITH judged AS (
    -- DuckDB's parser also accepts trailing commas, NaN and infinities, which strict JSON doesn't.
    SELECT *, coalesce(
        json_valid(payload)
        AND regexp_matches(payload, '^[ \t\r\n]*\{')
        AND NOT regexp_matches(
            regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
        ), false) AS is_object
    FROM $records
), members AS (
    SELECT topic, rec_offset, member.key AS name,
        arg_max(member.value::VARCHAR, member.id) AS token,
        CASE arg_max(member.type, member.id)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS kind
    FROM judged, json_each(CASE WHEN is_object THEN payload ELSE '{}' END) AS member
    GROUP BY ALL
), readings AS (
    SELECT *,
        CASE WHEN kind = 'string' THEN token ->> '$' END AS as_text,
        CASE
            WHEN kind = 'number' THEN try_cast(trunc(try_cast(token AS DOUBLE)) AS INTEGER)
            WHEN regexp_full_match(as_text, '[+-]?[0-9]+') THEN try_cast(as_text AS INTEGER)
        END AS as_integer,
        CASE
            WHEN kind = 'number' THEN try_cast(token AS DOUBLE)
            WHEN regexp_full_match(as_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(as_text AS DOUBLE)
        END AS any_double,
        CASE WHEN isfinite(any_double) THEN any_double END AS as_double
    FROM members
), fields AS (
    SELECT topic, rec_offset, list(name ORDER BY name) AS names, list(kind ORDER BY name) AS kinds,
        max(as_text) FILTER (name = 'product_name') AS product_name,
        max(as_text) FILTER (name = 'size') AS size,
        max(as_integer) FILTER (name = 'milk') AS milk,
        max(as_integer) FILTER (name = 'whip') AS whip,
        max(as_integer) FILTER (name = 'serv_size_m_l') AS serv_size_m_l,
        max(as_integer) FILTER (name = 'calories') AS calories,
        max(as_double) FILTER (name = 'total_fat_g') AS total_fat_g,
        max(as_double) FILTER (name = 'saturated_fat_g') AS saturated_fat_g,
        max(as_double) FILTER (name = 'trans_fat_g') AS trans_fat_g,
        max(as_integer) FILTER (name = 'cholesterol_mg') AS cholesterol_mg,
        max(as_integer) FILTER (name = 'sodium_mg') AS sodium_mg,
        max(as_double) FILTER (name = 'total_carbs_g') AS total_carbs_g,
        max(as_double) FILTER (name = 'fiber_g') AS fiber_g,
        max(as_double) FILTER (name = 'sugar_g') AS sugar_g,
        max(as_integer) FILTER (name = 'caffeine_mg') AS caffeine_mg,
        max(as_text) FILTER (name = 'join_id') AS join_id
    FROM readings
    GROUP BY ALL
)
SELECT * FROM judged LEFT JOIN fields USING (topic, rec_offset)
