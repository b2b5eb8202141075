SELECT * FROM store_entries
