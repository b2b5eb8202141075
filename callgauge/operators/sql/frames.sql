-- Each frame of the two API topics, with the reason why it is invalid, if it is.
SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_payload'
            WHEN octet_length(msg_value) < 16 THEN 'short_uuid'
            WHEN octet_length(msg_value) = 16 THEN 'missing_method'
            WHEN hex(msg_value)[33:34] NOT IN ('01', '02', '03', '04') THEN 'unknown_method'
       END AS reason
FROM api_frames
WHERE topic IN ('api-v1', 'api-v2')
