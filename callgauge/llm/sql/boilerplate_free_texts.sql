WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM texts
    )
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 5 AS is_boilerplate
    FROM lines GROUP BY content
), cleaned AS (
    SELECT row_no, count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text
    FROM lines JOIN spread USING (content) GROUP BY row_no
)
SELECT doc_id, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM texts LEFT JOIN cleaned USING (row_no)
