SELECT route_before AS from_route, route AS to_route, count(*) AS transition_count,
       count(DISTINCT user_id) AS user_count, count(*) / sum(count(*)) OVER (PARTITION BY route_before) AS probability
FROM session_calls
WHERE NOT starts_session
GROUP BY route_before, route
