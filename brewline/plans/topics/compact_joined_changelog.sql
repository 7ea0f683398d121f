-- Each product's record with the latest time in its join id.
WITH timed AS (
    SELECT product_name, rec_offset,
        try_cast(regexp_extract(join_id, '_([0-9]+)$', 1) AS BIGINT) AS join_ms, payload
    FROM typed_downstream_topics
    WHERE topic = 'complete-drinks-info' AND product_name IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY product_name) AS updates
FROM timed
QUALIFY row_number() OVER (
    PARTITION BY product_name
    ORDER BY join_ms DESC NULLS LAST, if(join_ms IS NULL, rec_offset, 0), rec_offset DESC
) = 1
