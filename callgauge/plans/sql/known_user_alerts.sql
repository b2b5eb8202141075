SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, user_id, user_name,
       count(*) AS request_count, format('User ID: {}, Count: {}', user_id, count(*)) AS alert_line
FROM routed_calls
WHERE lane = 'enriched'
GROUP BY window_start, user_id, user_name
HAVING count(*) > 5
