WITH marked AS (
    SELECT *, lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start)
              IS DISTINCT FROM window_start - INTERVAL 30 SECOND AS opens
    FROM archived_counts
    WHERE request_count > 5
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY window_start) AS episode FROM marked
)
SELECT user_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 30 SECOND AS episode_end,
       count(*) AS window_count, sum(request_count)::BIGINT AS request_count, max(request_count) AS peak_count
FROM numbered
GROUP BY user_id, episode
