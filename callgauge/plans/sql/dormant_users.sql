WITH last_calls AS (SELECT user_id, max(called_at) AS last_called_at FROM archived_calls GROUP BY ALL)
SELECT user_id, user_role, last_called_at,
       ((SELECT max(call_date) FROM archived_calls) - last_called_at::DATE)::INT AS idle_days
FROM store_entries LEFT JOIN last_calls USING (user_id)
WHERE reason IS NULL AND (last_called_at IS NULL OR idle_days >= 14)
