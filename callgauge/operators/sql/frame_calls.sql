-- Valid frames, decoded. A broken path is cut into UTF-8 sequences and their maximal subparts.
SELECT * EXCLUDE (reason), topic AS api_version,
       time_bucket(INTERVAL 30 SECOND, msg_time) AS window_start,
       lower(regexp_replace(hex(msg_value)[1:32], '(.{8})(.{4})(.{4})(.{4})', '\1-\2-\3-\4-')) AS user_id,
       MAP {'01': 'Get', '02': 'Post', '03': 'Put', '04': 'Patch'}[hex(msg_value)[33:34]] AS http_method,
       coalesce(try(decode(unhex(hex(msg_value)[35:]))), array_to_string(list_transform(
           regexp_extract_all(hex(msg_value)[35:],
               '(?:C[2-9A-F]|D.)[89AB].'
               || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
               || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}'
               || '|..'),
           lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS api_path
FROM frames
WHERE reason IS NULL
