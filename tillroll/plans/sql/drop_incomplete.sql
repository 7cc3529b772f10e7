SELECT * FROM users_marked WHERE COLUMNS(*) IS NOT NULL
