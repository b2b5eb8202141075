-- Each linked account with its group.
WITH RECURSIVE reach AS (
    SELECT a AS user_id, a AS origin FROM email_links
    UNION
    SELECT b, origin FROM reach JOIN email_links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY user_id
