-- Every drink with a readable milk, in the branch of that milk.
SELECT rec_offset,
    CASE milk WHEN 0 THEN 'no_milk' WHEN 5 THEN 'coconut_milk' ELSE 'other_milk' END AS branch,
    rec_key, payload, rec_time
FROM typed_product_topic
WHERE milk IS NOT NULL
