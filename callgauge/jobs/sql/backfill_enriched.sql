SELECT msg_time::DATE AS enriched_date, date_trunc('millisecond', msg_time) AS enriched_at, api_version, user_id,
       http_method, api_path, user_name, user_email, user_role
FROM routed_calls
WHERE lane = 'enriched'
