SELECT * FROM message_counts
