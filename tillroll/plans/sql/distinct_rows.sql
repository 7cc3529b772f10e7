SELECT DISTINCT * FROM legacy_users
