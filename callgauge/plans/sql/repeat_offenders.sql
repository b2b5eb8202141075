WITH alerts AS (
    SELECT *, window_start::DATE AS day,
           window_start::DATE - dense_rank() OVER (PARTITION BY user_id ORDER BY window_start::DATE)::INT AS streak
    FROM archived_counts
    WHERE request_count > 5
), sized AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY user_id, streak) AS streak_days FROM alerts
)
SELECT user_id, count(*) AS alert_count, count(DISTINCT day) AS alert_days, max(streak_days) AS longest_streak,
       sum(request_count - 5)::BIGINT AS excess_calls,
       rank() OVER (ORDER BY sum(request_count - 5) DESC) AS offender_rank
FROM sized
GROUP BY user_id
HAVING alert_days >= 3
