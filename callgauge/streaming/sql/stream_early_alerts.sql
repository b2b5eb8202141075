SELECT window_start, user_id, count(*) AS request_count,
       list(enriched_at ORDER BY enriched_at)[6] AS triggered_at, max(enriched_at) AS last_at
FROM message_calls
GROUP BY ALL
HAVING count(*) > 5
