WITH lanes AS (
    SELECT topic, msg_time, msg_value, lane FROM routed_calls
    UNION ALL SELECT topic, msg_time, msg_value, 'invalid' FROM frames WHERE reason IS NOT NULL
)
SELECT topic, time_bucket(INTERVAL 5 MINUTE, msg_time) AS period_start, count(*) AS frame_count,
       count(*) FILTER (lane = 'invalid') AS invalid_count, count(*) FILTER (lane = 'no_user') AS no_user_count,
       count(*) FILTER (lane = 'failure') AS failure_count, count(*) FILTER (lane = 'enriched') AS enriched_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes, invalid_count * 10 > frame_count AS unhealthy
FROM lanes
GROUP BY 1, 2
