WITH arrivals AS (
    SELECT time_bucket(INTERVAL 30 SECOND, msg_time) AS window_start, user_id, count(*) AS calls
    FROM message_calls
    GROUP BY 1, 2
)
SELECT window_start, user_id, coalesce(request_count, 0) AS stamped_count, coalesce(calls, 0) AS arrival_count,
       CASE WHEN arrival_count <= 5 THEN 'stamped' WHEN stamped_count <= 5 THEN 'arrival' ELSE 'both' END AS raised_by
FROM message_counts FULL JOIN arrivals USING (window_start, user_id)
WHERE request_count > 5 OR calls > 5
