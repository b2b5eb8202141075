-- Pairs of different accounts that use the same email address.
WITH uses AS (
    SELECT DISTINCT user_id,
           translate(regexp_replace(user_email, '^ +| +$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM (SELECT user_id, user_email FROM store_entries
          UNION ALL SELECT user_id, user_email FROM user_rows WHERE reason IS NULL
          UNION ALL SELECT user_id, user_email FROM call_history)
    WHERE contains(user_email, '@')
)
SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM uses x JOIN uses y USING (email) WHERE a <> b
