SELECT api_version, msg_partition, msg_offset, user_id, http_method, api_path, lane = 'enriched' AS known,
       if(known, user_name, 'Unknown') AS user_name, user_email, user_role
FROM routed_calls
WHERE lane <> 'failure'
