SELECT * FROM listed_users
