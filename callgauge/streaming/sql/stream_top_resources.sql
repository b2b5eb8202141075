WITH usage AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, enriched_at) AS period_start, split_part(api_path, '?', 1) AS resource,
           count(DISTINCT user_id) AS user_count, count(*) AS call_count
    FROM message_calls
    GROUP BY ALL
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY user_count DESC, call_count DESC, resource)::INT AS place,
       resource, user_count, call_count
FROM usage
QUALIFY place <= 5
