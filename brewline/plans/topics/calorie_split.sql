-- Every drink with readable calories, in the high or the low calorie topic.
SELECT rec_offset, if(calories >= 200, 'high-calorie-drinks', 'low-calorie-drinks') AS topic,
    rec_key, payload, rec_time
FROM typed_drinks_info
WHERE calories IS NOT NULL
