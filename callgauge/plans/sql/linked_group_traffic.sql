WITH windows AS (
    SELECT group_id, group_size, window_start, sum(request_count)::BIGINT AS calls,
           max(request_count) AS heaviest
    FROM archived_counts JOIN account_groups USING (user_id)
    GROUP BY ALL
)
SELECT group_id, group_size, sum(calls)::BIGINT AS call_count, max(calls) AS peak_count,
       count(*) FILTER (calls > 5) AS alert_count,
       count(*) FILTER (calls > 5 AND heaviest <= 5) AS hidden_alerts
FROM windows
GROUP BY ALL
