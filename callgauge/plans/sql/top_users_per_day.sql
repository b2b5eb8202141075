WITH counts AS (
    SELECT call_date, coalesce(user_role, 'Unknown') AS user_role, user_id, count(*) AS call_count
    FROM archived_calls
    GROUP BY 1, 2, 3
)
SELECT call_date, user_role,
       row_number() OVER (PARTITION BY call_date, user_role ORDER BY call_count DESC, user_id)::INT AS place,
       user_id, call_count, call_count / sum(call_count) OVER (PARTITION BY call_date) AS day_share
FROM counts
QUALIFY place <= 10
