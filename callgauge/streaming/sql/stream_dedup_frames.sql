SELECT DISTINCT ON (topic, msg_time, msg_value) api_version, msg_time, user_id, http_method, api_path
FROM frame_calls
