-- Each archived call once, with its number of copies, its session and the route before it.
WITH once AS (
    SELECT *, count(*) AS copies FROM archived_calls GROUP BY ALL
), marked AS (
    SELECT *, lag(route) OVER w AS route_before,
           coalesce(called_at - lag(called_at) OVER w > INTERVAL 30 MINUTE, true) AS starts_session
    FROM once
    WINDOW w AS (PARTITION BY user_id ORDER BY called_at, call_id)
)
SELECT *, sum(starts_session::INT) OVER (PARTITION BY user_id ORDER BY called_at, call_id) AS session_no
FROM marked
