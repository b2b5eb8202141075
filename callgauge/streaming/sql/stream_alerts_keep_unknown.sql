SELECT window_start, user_id, count(*) AS request_count,
       last(if(lacks_user, 'Unknown', user_name) ORDER BY enriched_at, msg_partition, msg_offset) AS user_name
FROM messages
WHERE reason IS NULL OR call_is_valid AND lacks_user
GROUP BY window_start, user_id
HAVING count(*) > 5
