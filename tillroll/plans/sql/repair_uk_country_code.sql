SELECT "index", country, CASE WHEN country = 'United Kingdom' THEN 'GB' ELSE country_code END AS country_code
FROM legacy_users
