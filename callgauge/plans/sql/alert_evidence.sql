WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, user_id, api_path) AS path_calls FROM archived_calls
)
SELECT window_start, user_id, count(*) AS request_count,
       count(*) FILTER (http_method <> 'Get') AS write_count, count(DISTINCT api_path) AS path_count,
       first(api_path ORDER BY path_calls DESC, api_path) AS top_path, max(path_calls) AS top_path_count,
       first(user_role ORDER BY called_at DESC, call_id DESC) AS user_role
FROM calls
GROUP BY window_start, user_id
HAVING count(*) > 5
