-- Per key, its records and how many partners its drinks have.
WITH d AS (
    SELECT * FROM drinks_info WHERE rec_key IS NOT NULL AND payload IS NOT NULL
), n AS (
    SELECT * FROM nutrition_info WHERE rec_key IS NOT NULL AND payload IS NOT NULL
), records AS (
    SELECT d.rec_key, count(n.rec_offset) AS partners
    FROM d LEFT JOIN n ON d.rec_key = n.rec_key
        AND abs(epoch_ms(d.rec_time) - epoch_ms(n.rec_time)) <= 300000
    GROUP BY d.rec_key, d.rec_offset
    UNION ALL
    SELECT rec_key, NULL FROM n
)
SELECT rec_key, count(partners) AS drinks, count(*) - count(partners) AS nutrition_records,
    coalesce(sum(partners), 0)::BIGINT AS pairs,
    count(*) FILTER (partners > 0) AS matched_drinks,
    coalesce(max(partners), 0) AS most_partners
FROM records
GROUP BY rec_key
