-- One line of text for every input record from the reader's last commit on.
WITH records AS (
    SELECT * REPLACE ('drinks-info' AS topic) FROM drinks_info
    UNION ALL SELECT * REPLACE ('nutrition-info' AS topic) FROM nutrition_info
), starts AS (
    SELECT topic, arg_max(next_offset, commit_id) AS next_offset FROM consumer_offsets
    WHERE consumer = 'input_export'
    GROUP BY topic
)
SELECT topic, rec_offset,
    regexp_replace(
        'Topic: ' || topic || ', Key: ' || coalesce(rec_key, 'null')
            || ', Value: ' || coalesce(payload, 'null'),
        '[\r\n]', ' ', 'g'
    ) AS line_text
FROM records JOIN starts USING (topic)
WHERE rec_offset >= next_offset
