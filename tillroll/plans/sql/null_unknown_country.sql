SELECT "index", store_code, CASE WHEN country_code IN ('GB', 'DE', 'US') THEN country_code END AS country_code
FROM store_details
