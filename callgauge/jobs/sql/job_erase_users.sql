WITH accounts AS (
    SELECT user_id FROM store_entries WHERE ends_with(user_email, '@campus.test')
), all_rows AS (
    -- A row is searched for an id in its text, or compared with it by its caller.
    SELECT 'user_store' AS source_table, concat_ws(' ', store_key, store_value) AS text, NULL AS caller FROM user_store
    UNION ALL SELECT 'user_file_lines', line_text, NULL FROM user_file_lines
    UNION ALL SELECT 'enriched_messages', regexp_replace(msg_value::VARCHAR, '\\x..', ' ', 'g'), NULL FROM enriched_messages
    UNION ALL SELECT 'api_frames', NULL, try_cast(left(hex(msg_value), 32) AS UUID)::VARCHAR FROM api_frames
    UNION ALL SELECT 'call_history', NULL, user_id FROM call_history
    UNION ALL SELECT 'recent_calls', NULL, user_id FROM recent_calls
    UNION ALL SELECT 'abuse_reviews', NULL, user_id FROM abuse_reviews
    UNION ALL SELECT 'day_reviews', NULL, user_id FROM day_reviews
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, source_table, lower(text) AS text, caller FROM all_rows
), hits AS (
    SELECT source_table, row_no, user_id FROM numbered JOIN accounts ON caller = user_id
    UNION ALL
    SELECT source_table, row_no, user_id FROM numbered JOIN accounts ON contains(text, user_id) WHERE text IS NOT NULL
), kept AS (
    SELECT source_table, count(row_no) AS kept_rows
    FROM unnest(['user_store', 'user_file_lines', 'enriched_messages', 'api_frames', 'call_history',
                 'recent_calls', 'abuse_reviews', 'day_reviews']) AS names(source_table)
    LEFT JOIN (FROM numbered ANTI JOIN hits USING (row_no)) USING (source_table)
    GROUP BY source_table
)
SELECT source_table, user_id, count(row_no) AS erased_rows, kept_rows
FROM (FROM kept, accounts) LEFT JOIN hits USING (source_table, user_id)
GROUP BY source_table, user_id, kept_rows
