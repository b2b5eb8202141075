SELECT api_version, msg_partition, msg_offset, msg_time, user_id, http_method, api_path FROM frame_calls
