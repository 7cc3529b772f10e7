SELECT country_code, CAST(SUM(staff_numbers) AS BIGINT) AS total_staff_numbers FROM stores_final
GROUP BY country_code ORDER BY total_staff_numbers DESC, country_code ASC
