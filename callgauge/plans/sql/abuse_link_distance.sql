WITH RECURSIVE nearest (user_id, distance, source_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id
    FROM abuse_reviews
    WHERE abusive IS NOT NULL
    GROUP BY user_id
    HAVING last(abusive ORDER BY reviewed_at, review_id)
    UNION ALL
    SELECT b, min(distance) + 1, min(source_id)
    FROM nearest JOIN email_links ON a = user_id
    WHERE b NOT IN (SELECT user_id FROM recurring.nearest)
    GROUP BY b
)
SELECT * FROM nearest
