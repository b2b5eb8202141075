SELECT *, format('User ID: {}, Count: {}', user_id, request_count) AS alert_line
FROM message_counts
WHERE request_count > 5
