-- The user entries after such a load.
SELECT * FROM store_entries UNION ALL BY NAME SELECT * FROM uploaded_users
