-- The earliest valid row of each user, in any file.
SELECT user_id, file_id, line_no, user_name, user_email, user_role
FROM user_rows
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_id, line_no) = 1
