WITH compared AS (
    SELECT file_id, line_no, unnest(['name', 'email', 'role']) AS field, user_id,
           unnest([e.user_name, e.user_email, e.user_role]) AS stored_value,
           unnest([r.user_name, r.user_email, r.user_role]) AS file_value
    FROM user_rows r JOIN store_entries e USING (user_id)
    WHERE r.reason IS NULL AND e.reason IS NULL
)
SELECT * FROM compared WHERE stored_value <> file_value
