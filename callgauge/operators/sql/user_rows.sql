-- Each user row of the files, split into fields, with the reason why it is invalid, if it is.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),') AS parts
    FROM user_file_lines
    WHERE line_no > 1 AND line_text <> ''
), unquoted AS (
    SELECT *, list_transform(parts, lambda p: if(p[1] = '"', replace(p[2:-3], '""', '"'), p[1:-2])) AS f
    FROM split
)
SELECT file_id, line_no, line_text, lower(f[1]) AS user_id,
       f[2] AS user_name, f[3] AS user_email, f[4] AS user_role,
       CASE WHEN len(parts) <> 4 OR array_to_string(parts, '') <> line_text || ',' THEN 'malformed_row'
            WHEN NOT regexp_full_match(lower(f[1]), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_uuid'
            WHEN f[4] NOT IN ('User', 'Moderator', 'SuperUser') THEN 'unknown_role'
       END AS reason
FROM unquoted
