WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, window_start) AS in_window
    FROM routed_calls
    WHERE lane = 'no_user'
)
SELECT user_id, count(*) AS frame_count, min(msg_time) AS first_at, max(msg_time) AS last_at,
       count(DISTINCT window_start) FILTER (in_window > 5) AS missed_alerts,
       CASE WHEN user_id IN (SELECT user_id FROM uploaded_users) THEN 'load'
            WHEN user_id IN (SELECT user_id FROM listed_users) THEN 'fix_file'
            ELSE 'not_listed'
       END AS remedy
FROM calls
GROUP BY user_id
