SELECT DISTINCT msg_partition, msg_offset, enriched_at, api_version, user_id, http_method, api_path,
       stored_user_id, user_name, user_email, user_role
FROM message_calls
