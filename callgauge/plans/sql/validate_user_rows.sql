SELECT file_id, line_no, reason, line_text FROM user_rows WHERE reason IS NOT NULL
