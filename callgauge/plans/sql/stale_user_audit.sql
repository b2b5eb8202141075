SELECT m.user_id,
       CASE WHEN e.user_id IS NULL THEN 'not_stored'
            WHEN e.reason IS NOT NULL THEN 'unreadable'
            WHEN m.user_role <> e.user_role THEN 'role_changed'
            WHEN m.user_name <> e.user_name OR m.user_email <> e.user_email THEN 'details_changed'
       END AS finding,
       count(*) AS message_count, max(enriched_at) AS last_at
FROM message_calls m LEFT JOIN store_entries e ON m.user_id = e.user_id
WHERE finding IS NOT NULL
GROUP BY ALL
