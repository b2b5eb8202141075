WITH records AS (
    SELECT 'api_frames' AS source_table, topic, msg_partition, msg_offset FROM api_frames
    UNION ALL SELECT 'enriched_messages', '', msg_partition, msg_offset FROM enriched_messages
), steps AS (
    SELECT *, greatest(0, msg_offset - 1 - lag(msg_offset)
                          OVER (PARTITION BY source_table, topic, msg_partition ORDER BY msg_offset)) AS gap
    FROM records
)
SELECT source_table, topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS record_count, count(*) - count(DISTINCT msg_offset) AS repeated_rows,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM steps
GROUP BY ALL
