SELECT api_version, msg_partition, msg_offset, user_id, http_method, api_path, reason
FROM routed_calls
WHERE lane = 'failure'
