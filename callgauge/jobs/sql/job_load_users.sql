SELECT 'user:{' || user_id || '}' AS store_key, user_name, user_email, user_role, file_id, line_no
FROM loaded_entries
