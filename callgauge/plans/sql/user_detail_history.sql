WITH calls AS (
    SELECT DISTINCT * FROM archived_calls WHERE user_role IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY called_at, call_id) AS n,
           row_number() OVER (PARTITION BY user_id, user_name, user_email, user_role
                              ORDER BY called_at, call_id) AS n_alike
    FROM calls
), runs AS (
    SELECT user_id, user_name, user_email, user_role, n - n_alike AS run,
           min(n) AS first_n, min(called_at) AS valid_from, count(*) AS call_count
    FROM numbered
    GROUP BY ALL
)
SELECT user_id, row_number() OVER w AS version_no, user_name, user_email, user_role,
       valid_from, lead(valid_from) OVER w AS valid_to, call_count
FROM runs
WINDOW w AS (PARTITION BY user_id ORDER BY first_n)
