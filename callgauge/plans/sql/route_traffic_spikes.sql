WITH per_user AS (
    SELECT route, date_trunc('hour', called_at) AS hour_start, user_id, count(*) AS calls
    FROM archived_calls
    GROUP BY ALL
), hourly AS (
    SELECT route, hour_start, sum(calls)::BIGINT AS call_count,
           first(user_id ORDER BY calls DESC, user_id) AS top_user_id, max(calls) AS top_user_calls
    FROM per_user
    GROUP BY ALL
)
SELECT h.route, h.hour_start, h.call_count, median(coalesce(p.call_count, 0))::BIGINT AS usual_count,
       h.top_user_id, h.top_user_calls
FROM (SELECT *, unnest(range(1, 8)) AS back FROM hourly) h
LEFT JOIN hourly p ON p.route = h.route AND p.hour_start = h.hour_start - to_days(back::INT)
WHERE h.hour_start::DATE >= (SELECT min(call_date) + 7 FROM archived_calls) AND h.call_count >= 20
GROUP BY ALL
HAVING h.call_count > 3 * usual_count
