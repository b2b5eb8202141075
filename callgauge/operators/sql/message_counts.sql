-- Valid messages per user and window.
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, user_id, count(*) AS request_count
FROM message_calls
GROUP BY ALL
