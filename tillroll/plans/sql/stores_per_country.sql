SELECT country_code, COUNT(*) AS total_no_stores FROM stores_final GROUP BY country_code
