WITH windows AS (
    SELECT user_id, make_timestamp(epoch_us(called_at))::DATE AS call_date,
           count(*) AS calls, count(*) FILTER (http_method <> 'Get') AS writes
    FROM call_history
    GROUP BY user_id, call_date, floor(epoch_us(called_at) / 30000000)
)
SELECT user_id, call_date, call_date < DATE '2025-03-17' AS expired, sum(calls)::BIGINT AS call_count,
       sum(writes)::BIGINT AS write_count, count(*) FILTER (calls > 5) AS alert_count
FROM windows
GROUP BY user_id, call_date
