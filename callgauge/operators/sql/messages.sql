-- Each record of the enriched log, parsed. call_is_valid leaves the user aside.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS doc
    FROM enriched_messages
), fields AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_value,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.apiUsageEvent'), 'NULL') IN ('OBJECT', 'NULL')
               AND coalesce(json_type(doc, '$.user'), 'NULL') IN ('OBJECT', 'NULL')
               AND coalesce(json_type(doc, '$.timestamp'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
               AS well_formed,
           coalesce(json_type(doc, '$.user'), 'NULL') = 'NULL' AS lacks_user,
           try(epoch_ms((doc ->> '$.timestamp')::BIGINT)) AS enriched_at,
           doc ->> '$.apiUsageEvent.apiVersion' AS api_version,
           lower(doc ->> '$.apiUsageEvent.userId') AS user_id,
           doc ->> '$.apiUsageEvent.method' AS http_method,
           doc ->> '$.apiUsageEvent.path' AS api_path,
           lower(doc ->> '$.user.userId') AS stored_user_id,
           doc ->> '$.user.name' AS user_name,
           doc ->> '$.user.email' AS user_email,
           doc ->> '$.user.role' AS user_role
    FROM documents
), checks AS (
    SELECT *,
           enriched_at IS NOT NULL AND api_version || user_id || http_method || api_path IS NOT NULL AS has_call,
           regexp_full_match(user_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS has_caller,
           http_method IN ('Get', 'Post', 'Put', 'Patch') AS has_method
    FROM fields
)
SELECT *, time_bucket(INTERVAL 30 SECOND, enriched_at) AS window_start,
       well_formed AND has_call AND has_caller AND has_method AS call_is_valid,
       CASE WHEN msg_value IS NULL THEN 'null_payload'
            WHEN well_formed IS NOT TRUE THEN 'malformed_json'
            WHEN NOT has_call OR stored_user_id || user_name || user_email || user_role IS NULL
                THEN 'missing_field'
            WHEN NOT has_caller
                OR NOT regexp_full_match(stored_user_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN 'bad_uuid'
            WHEN NOT has_method THEN 'unknown_method'
            WHEN user_role NOT IN ('User', 'Moderator', 'SuperUser') THEN 'unknown_role'
       END AS reason
FROM checks
