-- One line of text for every record of the six result topics.
SELECT topic, rec_offset, if(topic LIKE '%milk_drinks', 'milk', 'join') AS feed,
    regexp_replace(
        'Topic: ' || topic || ', Key: ' || coalesce(rec_key, 'null')
            || ', Value: ' || coalesce(payload, 'null'),
        '[\r\n]', ' ', 'g'
    ) AS line_text
FROM downstream_topics
WHERE topic IN (
    'no_milk_drinks', 'coconut_milk_drinks', 'other_milk_drinks',
    'high-calorie-drinks', 'low-calorie-drinks', 'complete-drinks-info'
)
