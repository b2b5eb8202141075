WITH counts AS (
    SELECT coalesce(user_role, 'Unknown') AS user_role, user_id, window_start, count(*) AS calls
    FROM archived_calls
    GROUP BY 1, 2, 3
), sorted AS (
    SELECT user_role, list(calls ORDER BY calls) AS calls FROM counts GROUP BY user_role
)
SELECT user_role, permille, len(calls) AS window_count,
       calls[(len(calls) * permille + 999) // 1000] AS request_count
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM sorted)
