-- Every update of the two totals behind its caption.
SELECT topic, rec_offset,
    if(topic = 'high_calorie_count', 'Drinks over 200 kcal: ', 'Calories in drinks without milk: ')
        || coalesce(payload, 'null') AS line_text,
    rec_offset = max(rec_offset) OVER (PARTITION BY topic) AS is_current
FROM downstream_topics
WHERE topic IN ('high_calorie_count', 'no_milk_calories_sum')
