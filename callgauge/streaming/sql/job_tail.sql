-- A broken line is cut into UTF-8 sequences and their maximal subparts.
WITH lines AS (
    SELECT msg_partition, msg_offset,
           encode('Key: ') || coalesce(msg_key, encode('null'))
               || encode(', Value: ') || coalesce(msg_value, encode('null')) AS raw_line
    FROM enriched_messages
)
SELECT msg_partition, msg_offset,
       coalesce(try(decode(raw_line)), array_to_string(list_transform(
           regexp_extract_all(hex(raw_line),
               '(?:C[2-9A-F]|D.)[89AB].'
               || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
               || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}'
               || '|..'),
           lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS line
FROM lines
