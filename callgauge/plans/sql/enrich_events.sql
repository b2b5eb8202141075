SELECT api_version, msg_partition, msg_offset, msg_time, user_id, http_method, api_path,
       user_name, user_email, user_role
FROM routed_calls
WHERE lane = 'enriched'
