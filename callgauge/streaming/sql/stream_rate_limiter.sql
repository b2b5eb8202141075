-- Walks through each user's calls one at a time, keeping the accepted ones of the last 30 seconds.
WITH RECURSIVE calls AS (
    SELECT user_id, enriched_at, window_start, row_number() OVER (PARTITION BY user_id ORDER BY enriched_at) AS n
    FROM message_calls
), walk AS (
    SELECT user_id, n, true AS accepted, [enriched_at] AS recent FROM calls WHERE n = 1
    UNION ALL
    SELECT user_id, n, len(kept) < 5, if(len(kept) < 5, list_append(kept, enriched_at), kept)
    FROM (SELECT c.*, list_filter(recent, lambda t: t > enriched_at - INTERVAL 30 SECOND) AS kept
          FROM walk w JOIN calls c ON c.user_id = w.user_id AND c.n = w.n + 1)
)
SELECT user_id, window_start, count(*) FILTER (accepted) AS accepted_count,
       count(*) FILTER (NOT accepted) AS denied_count, min(enriched_at) FILTER (NOT accepted) AS first_denied_at
FROM calls JOIN walk USING (user_id, n)
GROUP BY ALL
HAVING denied_count > 0
