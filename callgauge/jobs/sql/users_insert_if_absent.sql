SELECT user_id, user_name, user_email, user_role, file_id, line_no
FROM listed_users ANTI JOIN store_entries USING (user_id)
