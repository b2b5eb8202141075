-- Archived calls per user and window.
SELECT user_id, window_start, count(*) AS request_count FROM archived_calls GROUP BY ALL
