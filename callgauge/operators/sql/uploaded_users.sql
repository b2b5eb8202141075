-- The rows that a load inserts when it refuses files with an invalid row.
SELECT user_id, file_id, line_no, user_name, user_email, user_role
FROM user_rows
WHERE file_id NOT IN (SELECT file_id FROM user_rows WHERE reason IS NOT NULL)
  AND user_id NOT IN (SELECT user_id FROM store_entries)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_id, line_no) = 1
