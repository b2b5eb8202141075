WITH calls AS (
    SELECT user_id, called_at, api_version = 'api-v1' AS is_old,
           min(called_at) FILTER (api_version = 'api-v2') OVER (PARTITION BY user_id) AS switched_at
    FROM archived_calls
    WHERE api_version IN ('api-v1', 'api-v2')
)
SELECT user_id, count(*) FILTER (is_old) AS v1_calls, count(*) FILTER (NOT is_old) AS v2_calls,
       max(called_at) FILTER (is_old) AS last_v1_at, min(switched_at) AS first_v2_at,
       count(*) FILTER (is_old AND called_at >= switched_at) AS v1_calls_after,
       CASE WHEN v2_calls = 0 THEN 'v1_only' WHEN v1_calls = 0 THEN 'v2_only'
            WHEN v1_calls_after = 0 THEN 'migrated' ELSE 'mixed' END AS stage
FROM calls
GROUP BY user_id
