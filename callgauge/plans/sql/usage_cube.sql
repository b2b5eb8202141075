WITH calls AS (
    SELECT api_version AS v, http_method AS m, coalesce(user_role, 'Unknown') AS r, user_id FROM call_history
)
SELECT grouping(v, m, r)::INT AS total_level, coalesce(v, 'ALL') AS api_version, coalesce(m, 'ALL') AS http_method,
       coalesce(r, 'ALL') AS user_role, count(*) AS call_count, count(DISTINCT user_id) AS user_count
FROM calls
GROUP BY CUBE (v, m, r)
HAVING count(*) > 0
