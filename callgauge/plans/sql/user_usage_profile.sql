WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, window_start) AS in_window,
           epoch_us(called_at) - lag(epoch_us(called_at)) OVER (PARTITION BY user_id ORDER BY called_at) AS gap
    FROM (SELECT DISTINCT * FROM archived_calls)
)
SELECT user_id, count(*) AS call_count, count(DISTINCT call_date) AS active_days, count(DISTINCT route) AS route_count,
       avg((http_method <> 'Get')::INT) AS write_share, max(in_window) AS peak_count,
       median(gap) / 1e6 AS median_gap_seconds
FROM calls
GROUP BY user_id
