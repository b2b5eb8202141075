SELECT user_id, file_id IS NOT NULL AS repaired, r.user_name, r.user_email, r.user_role, file_id, line_no
FROM store_entries LEFT JOIN listed_users r USING (user_id)
WHERE reason IS NOT NULL
