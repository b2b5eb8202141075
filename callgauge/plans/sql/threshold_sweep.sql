WITH rules AS (
    SELECT window_seconds, unnest([3, 5, 10, 20, 50]) AS threshold
    FROM (SELECT unnest([10, 30, 60, 300]) AS window_seconds)
), counts AS (
    SELECT window_seconds, time_bucket(to_seconds(window_seconds), called_at), user_id, count(*) AS calls
    FROM (SELECT *, unnest([10, 30, 60, 300]) AS window_seconds FROM archived_calls)
    GROUP BY ALL
)
SELECT r.window_seconds, threshold, count(user_id) AS alert_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(calls - threshold), 0)::BIGINT AS excess_calls
FROM rules r LEFT JOIN counts c ON r.window_seconds = c.window_seconds AND calls > threshold
GROUP BY ALL
