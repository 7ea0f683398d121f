-- Each reader receives the records from its start on, whenever they were sent.
WITH records AS (
    SELECT 'drinks_info' AS source_table, * FROM drinks_info
    UNION ALL SELECT 'nutrition_info', * FROM nutrition_info
), starts AS (
    SELECT start_mode, source_table, min(rec_offset) AS start
    FROM records JOIN (VALUES
        ('earliest', TIMESTAMPTZ '-infinity'),
        ('time', TIMESTAMPTZ '2024-02-01 00:00:00+00'),
        ('latest', TIMESTAMPTZ '2024-03-01 00:00:00+00')
    ) AS readers (start_mode, since) ON rec_time >= since
    GROUP BY ALL
)
SELECT start_mode, source_table, make_timestamp(epoch_us(rec_time))::DATE AS rec_date,
    count(*) AS records, min(rec_offset) AS first_offset, max(rec_offset) AS last_offset
FROM records JOIN starts USING (source_table)
WHERE rec_offset >= start
GROUP BY ALL
