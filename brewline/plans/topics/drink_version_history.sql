-- Each variant's runs of equal serving size and calories.
WITH marked AS (
    SELECT *, serv_size_m_l IS DISTINCT FROM lag(serv_size_m_l) OVER sending
        OR calories IS DISTINCT FROM lag(calories) OVER sending AS starts_version
    FROM typed_drinks_info
    WHERE product_name IS NOT NULL AND size IS NOT NULL AND milk IS NOT NULL AND whip IS NOT NULL
        AND serv_size_m_l IS NOT NULL AND calories IS NOT NULL
    WINDOW sending AS (PARTITION BY product_name, size, milk, whip ORDER BY rec_time, rec_offset)
), numbered AS (
    SELECT *, count(*) FILTER (starts_version) OVER (
        PARTITION BY product_name, size, milk, whip ORDER BY rec_time, rec_offset
    ) AS version_no
    FROM marked
)
SELECT product_name, size, milk, whip, version_no, serv_size_m_l, calories,
    min(rec_time) AS valid_from,
    lead(min(rec_time)) OVER (
        PARTITION BY product_name, size, milk, whip ORDER BY version_no
    ) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY product_name, size, milk, whip, version_no, serv_size_m_l, calories
