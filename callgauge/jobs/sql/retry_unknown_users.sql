SELECT topic, msg_partition, msg_offset, user_id, if(file_id IS NULL, 'waiting', 'enriched') AS outcome,
       u.user_name, u.user_role
FROM routed_calls LEFT JOIN uploaded_users u USING (user_id)
WHERE lane = 'no_user'
