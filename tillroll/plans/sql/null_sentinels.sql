SELECT * FROM users_marked
