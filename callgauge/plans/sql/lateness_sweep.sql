WITH clocked AS (
    SELECT user_id, window_start,
           max(enriched_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM message_calls
), counts AS (
    SELECT lateness_seconds, window_start, user_id, count(*) AS calls,
           count(*) FILTER (window_start + to_seconds(30 + lateness_seconds) <= clock) AS late
    FROM (SELECT *, unnest([0, 30, 120, 600, 1800, 3600]) AS lateness_seconds FROM clocked)
    GROUP BY ALL
)
SELECT lateness_seconds, sum(calls)::BIGINT AS message_count, sum(late)::BIGINT AS late_count,
       count(*) FILTER (calls > 5) AS alert_count,
       count(*) FILTER (calls > 5 AND calls - late <= 5) AS lost_alerts
FROM counts
GROUP BY ALL
