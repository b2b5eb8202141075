SELECT call_id, called_at, user_id, e.user_name, e.user_email, e.user_role
FROM archived_calls c JOIN store_entries e USING (user_id)
WHERE reason IS NULL AND c.user_name IS NULL AND c.user_email IS NULL AND c.user_role IS NULL
