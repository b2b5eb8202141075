-- Valid messages.
SELECT * FROM messages WHERE reason IS NULL
