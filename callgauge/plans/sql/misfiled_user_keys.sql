WITH keyed AS (
    SELECT store_key,
           regexp_extract(lower(store_key), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS user_id
    FROM user_store
)
SELECT store_key, 'user:{' || user_id || '}' AS proper_key, count(topic) AS frame_count
FROM keyed ANTI JOIN store_entries USING (user_id) LEFT JOIN frame_calls USING (user_id)
WHERE user_id <> ''
GROUP BY ALL
