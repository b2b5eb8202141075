SELECT call_date, api_version, http_method, route, count(*) AS call_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (user_role IS NULL) AS unknown_calls
FROM archived_calls
GROUP BY ALL
