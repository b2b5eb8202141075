SELECT window_start, user_id, count(*) AS request_count,
       count(DISTINCT (msg_partition, msg_offset)) AS record_count, record_count <= 5 AS false_alert
FROM message_calls
GROUP BY window_start, user_id
HAVING count(*) > 5
