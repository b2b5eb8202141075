SELECT window_start, user_id, user_name, count(*) AS request_count
FROM frame_calls JOIN loaded_entries USING (user_id)
WHERE reason IS NULL
GROUP BY ALL
HAVING count(*) > 5
