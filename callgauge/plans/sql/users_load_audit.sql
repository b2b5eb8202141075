SELECT file_id, line_no, if(reason IS NULL, r.user_id, NULL) AS user_id,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN count(reason) OVER (PARTITION BY file_id) > 0 THEN 'file_refused'
            WHEN u.user_id IS NULL THEN 'already_exists'
            ELSE 'uploaded'
       END AS outcome
FROM user_rows r LEFT JOIN uploaded_users u USING (file_id, line_no)
