SELECT user_id,
       translate(string_split_regex(ltrim(api_path, '/'), '[/?]')[1],
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS area,
       count(*) AS violation_count, count(*) FILTER (http_method <> 'Get') AS write_count,
       count(*) FILTER (user_role IS NULL) AS no_role_count, min(called_at) AS first_at, max(called_at) AS last_at
FROM archived_calls
WHERE area = 'admin' AND coalesce(user_role, '') <> 'SuperUser'
   OR area = 'review' AND coalesce(user_role, '') NOT IN ('Moderator', 'SuperUser')
GROUP BY ALL
