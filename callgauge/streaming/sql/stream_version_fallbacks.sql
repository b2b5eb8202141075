SELECT v2.msg_partition, v2.msg_offset, v2.user_id, v2.http_method, v2.api_path,
       v2.msg_time AS v2_at, min(v1.msg_time) AS v1_at
FROM frame_calls v2 JOIN frame_calls v1 USING (msg_value)
WHERE v2.topic = 'api-v2' AND v1.topic = 'api-v1'
  AND v1.msg_time > v2.msg_time AND v1.msg_time <= v2.msg_time + INTERVAL 5 SECOND
GROUP BY ALL
