SELECT topic, msg_partition, msg_offset, reason, lower(hex(msg_value)) AS payload_hex
FROM frames
WHERE reason IS NOT NULL
