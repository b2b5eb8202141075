SELECT api_version, msg_partition, msg_offset, user_id, http_method, api_path
FROM routed_calls
WHERE lane = 'no_user'
