-- Each entry with a user key: its user, or the reason why it is unreadable.
WITH documents AS (
    SELECT store_key[7:42] AS user_id, store_value,
           CASE WHEN json_valid(store_value) THEN store_value END AS doc
    FROM user_store
    WHERE regexp_full_match(store_key, 'user:\{[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\}')
), fields AS (
    SELECT *, lower(doc ->> '$.userId') AS id, doc ->> '$.name' AS name,
           doc ->> '$.email' AS email, doc ->> '$.role' AS role
    FROM documents
), judged AS (
    SELECT *,
           CASE WHEN store_value IS NULL THEN 'null_payload'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
                WHEN id || name || email || role IS NULL THEN 'missing_field'
                WHEN NOT regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_uuid'
                WHEN role NOT IN ('User', 'Moderator', 'SuperUser') THEN 'unknown_role'
           END AS reason
    FROM fields
)
SELECT user_id, if(reason IS NULL, id, NULL) AS stored_user_id, if(reason IS NULL, name, NULL) AS user_name,
       if(reason IS NULL, email, NULL) AS user_email, if(reason IS NULL, role, NULL) AS user_role, reason
FROM judged
