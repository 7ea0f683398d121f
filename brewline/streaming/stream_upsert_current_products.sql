-- Each key's last sent drink and nutrition record, unless that is a deletion.
WITH last_sent AS (
    SELECT * FROM (
        SELECT true AS is_drink, * FROM typed_drinks_info
        UNION ALL SELECT false, * FROM typed_nutrition_info
    )
    WHERE rec_key IS NOT NULL AND (is_object OR payload IS NULL)
    QUALIFY is_object AND row_number() OVER (
        PARTITION BY is_drink, rec_key ORDER BY rec_time DESC, rec_offset DESC
    ) = 1
)
SELECT rec_key, d.rec_offset AS drink_offset, d.milk, d.calories,
    n.rec_offset AS nutrition_offset, n.sugar_g, n.caffeine_mg
FROM (FROM last_sent WHERE is_drink) AS d
FULL JOIN (FROM last_sent WHERE NOT is_drink) AS n USING (rec_key)
