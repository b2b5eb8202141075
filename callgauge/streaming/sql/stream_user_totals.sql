WITH calls AS (
    SELECT user_id, called_at, api_path, true AS archived FROM archived_calls
    UNION ALL SELECT user_id, enriched_at, api_path, false FROM message_calls
)
SELECT user_id, count(*) FILTER (archived) AS history_calls, count(*) FILTER (NOT archived) AS stream_calls,
       min(called_at) AS first_at, max(called_at) AS last_at, last(api_path ORDER BY called_at, api_path) AS last_path
FROM calls
GROUP BY user_id
