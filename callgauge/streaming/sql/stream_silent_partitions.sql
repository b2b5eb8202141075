WITH steps AS (
    SELECT topic, msg_partition, msg_time, max(msg_time) OVER () AS latest,
           lead(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_time) AS next_time
    FROM frames
)
SELECT topic, msg_partition, msg_time AS silent_from, coalesce(next_time, latest) AS silent_until,
       next_time IS NULL AS ongoing
FROM steps
WHERE silent_until - silent_from > INTERVAL 5 MINUTE
