WITH RECURSIVE floods AS (
    SELECT user_id, api_path, window_start FROM archived_calls GROUP BY ALL HAVING count(DISTINCT call_id) > 5
), links AS (
    SELECT x.user_id AS a, y.user_id AS b
    FROM floods x JOIN floods y USING (api_path, window_start)
    WHERE a <> b
    GROUP BY ALL
    HAVING count(*) >= 2
), reach AS (
    SELECT a AS user_id, a AS origin FROM links
    UNION
    SELECT b, origin FROM reach JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links WHERE a = user_id) AS link_count
FROM reach
GROUP BY user_id
