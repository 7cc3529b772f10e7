SELECT * FROM legacy_users WHERE length(country_code) = 2
