SELECT user_id, min(called_at) AS session_start, max(called_at) AS session_end, sum(copies)::BIGINT AS call_count,
       sum(if(http_method <> 'Get', copies, 0))::BIGINT AS write_count,
       first(api_path ORDER BY called_at, call_id) AS entry_path,
       last(api_path ORDER BY called_at, call_id) AS exit_path
FROM session_calls
GROUP BY user_id, session_no
