-- The data lines of the delivery with their typed fields and their first fault.
WITH split AS (
    SELECT *, regexp_extract_all(
        ',' || coalesce(line_text, ''), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1
    ) AS raw_fields
    FROM product_csv
    WHERE line_no <> 1
), cells AS (
    SELECT line_id, place, name, kind,
        CASE WHEN raw_fields[place] LIKE '"%'
            THEN replace(regexp_extract(raw_fields[place], '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE raw_fields[place]
        END AS as_text,
        CASE WHEN regexp_full_match(as_text, '[+-]?[0-9]+')
            THEN try_cast(as_text AS INTEGER)
        END AS as_integer,
        CASE
            WHEN regexp_full_match(as_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(as_text AS DOUBLE)) THEN try_cast(as_text AS DOUBLE)
        END AS as_double,
        CASE
            WHEN kind = 'integer' AND as_integer IS NULL THEN 'bad_integer'
            WHEN kind = 'double' AND as_double IS NULL THEN 'bad_decimal'
            WHEN length(as_text) > CASE name WHEN 'product_name' THEN 255 WHEN 'size' THEN 50 END
                THEN 'too_long'
        END AS fault
    FROM split, (VALUES
        (1, 'product_name', 'text'),
        (2, 'size', 'text'),
        (3, 'milk', 'integer'),
        (4, 'whip', 'integer'),
        (5, 'serv_size_m_l', 'integer'),
        (6, 'calories', 'integer'),
        (7, 'total_fat_g', 'double'),
        (8, 'saturated_fat_g', 'double'),
        (9, 'trans_fat_g', 'double'),
        (10, 'cholesterol_mg', 'integer'),
        (11, 'sodium_mg', 'integer'),
        (12, 'total_carbs_g', 'double'),
        (13, 'fiber_g', 'double'),
        (14, 'sugar_g', 'double'),
        (15, 'caffeine_mg', 'integer')
    ) AS declared (place, name, kind)
), typed AS (
    SELECT line_id,
        first(fault ORDER BY kind = 'text', place) FILTER (fault IS NOT NULL) AS fault,
        first(name ORDER BY kind = 'text', place) FILTER (fault IS NOT NULL) AS faulty_field,
        max(as_text) FILTER (place = 1) AS product_name,
        max(as_text) FILTER (place = 2) AS size,
        max(as_integer) FILTER (place = 3) AS milk,
        max(as_integer) FILTER (place = 4) AS whip,
        max(as_integer) FILTER (place = 5) AS serv_size_m_l,
        max(as_integer) FILTER (place = 6) AS calories,
        max(as_double) FILTER (place = 7) AS total_fat_g,
        max(as_double) FILTER (place = 8) AS saturated_fat_g,
        max(as_double) FILTER (place = 9) AS trans_fat_g,
        max(as_integer) FILTER (place = 10) AS cholesterol_mg,
        max(as_integer) FILTER (place = 11) AS sodium_mg,
        max(as_double) FILTER (place = 12) AS total_carbs_g,
        max(as_double) FILTER (place = 13) AS fiber_g,
        max(as_double) FILTER (place = 14) AS sugar_g,
        max(as_integer) FILTER (place = 15) AS caffeine_mg
    FROM cells
    GROUP BY line_id
)
SELECT * EXCLUDE (raw_fields, fault, faulty_field),
    CASE WHEN len(raw_fields) < 15 THEN 'too_few_fields' ELSE fault END AS reason,
    CASE WHEN len(raw_fields) >= 15 THEN faulty_field END AS field_name
FROM split JOIN typed USING (line_id)
