-- Valid frames with their stored user and their lane.
SELECT c.*, e.* EXCLUDE (user_id),
       CASE WHEN e.user_id IS NULL THEN 'no_user' WHEN e.reason IS NULL THEN 'enriched' ELSE 'failure' END AS lane
FROM frame_calls c LEFT JOIN store_entries e ON c.user_id = e.user_id
