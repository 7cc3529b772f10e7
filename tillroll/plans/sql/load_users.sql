SELECT * FROM users_final
