WITH RECURSIVE alerts AS (
    SELECT * FROM message_counts WHERE request_count > 5
), notified AS (
    SELECT user_id, min(window_start) AS since FROM alerts GROUP BY user_id
    UNION ALL
    SELECT user_id, min(window_start)
    FROM notified JOIN alerts USING (user_id)
    WHERE window_start >= since + INTERVAL 5 MINUTE
    GROUP BY user_id
)
SELECT user_id, since AS window_start, arg_min(request_count, a.window_start) AS request_count,
       count(*) - 1 AS suppressed_count
FROM notified JOIN alerts a USING (user_id)
WHERE a.window_start >= since AND a.window_start < since + INTERVAL 5 MINUTE
GROUP BY user_id, since
