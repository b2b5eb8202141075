WITH peaks AS (
    SELECT user_id, list(request_count ORDER BY request_count)[(95 * count(*) + 99) // 100] AS usual_peak
    FROM archived_counts
    GROUP BY user_id
)
SELECT window_start, user_id, request_count, usual_peak, greatest(5, usual_peak) AS user_limit
FROM message_counts LEFT JOIN peaks USING (user_id)
WHERE request_count > user_limit
