WITH RECURSIVE steps AS (
    SELECT user_id, session_no, route, row_number() OVER (PARTITION BY user_id ORDER BY called_at, call_id) AS n
    FROM session_calls
    WHERE starts_session OR route <> route_before
), runs AS (
    SELECT user_id, session_no, n, [route] AS routes, NULL::BIGINT AS session_count FROM steps
    UNION ALL
    SELECT s.user_id, s.session_no, s.n, list_append(routes, route),
           count(DISTINCT (s.user_id, s.session_no)) OVER (PARTITION BY routes, route) AS sessions
    FROM runs r JOIN steps s ON s.user_id = r.user_id AND s.session_no = r.session_no AND s.n = r.n + 1
    QUALIFY sessions >= 5 AND sessions * 100 >= (SELECT count(*) FROM session_calls WHERE starts_session)
)
SELECT array_to_string(routes, ' > ') AS route_sequence, len(routes)::INT AS route_count, session_count
FROM runs
WHERE len(routes) > 1
GROUP BY routes, session_count
