WITH judged AS (
    SELECT *, coalesce(window_start + INTERVAL 30 SECOND <= max(enriched_at) OVER (
                  PARTITION BY msg_partition ORDER BY msg_offset
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
    FROM message_calls
)
SELECT window_start, user_id, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       on_time_count > 5 AS alerted, on_time_count <= 5 AND count(*) > 5 AS alert_lost
FROM judged
GROUP BY window_start, user_id
