WITH records AS (
    SELECT DISTINCT msg_partition, msg_offset, time_bucket(INTERVAL 10 MINUTE, msg_time) AS period_start,
           epoch_us(msg_time) // 1000 - epoch_ms(enriched_at) AS lag_ms
    FROM message_calls
)
SELECT msg_partition, period_start, count(*) AS message_count,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS p50_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(99 * count(*) + 99) // 100] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (lag_ms > 30000) AS slow_count
FROM records
GROUP BY ALL
