SELECT window_start, user_id, count(*) AS request_count,
       last(user_name ORDER BY enriched_at, msg_partition, msg_offset) AS user_name
FROM message_calls
WHERE user_role = 'User'
GROUP BY window_start, user_id
HAVING count(*) > 5
