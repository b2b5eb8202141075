WITH placed AS (
    SELECT user_id, time_bucket(INTERVAL 10 SECOND, enriched_at) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM message_calls
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, user_id, count(*) AS request_count
FROM placed
GROUP BY ALL
HAVING count(*) > 5
