SELECT 'Web' AS location, COUNT(*) AS numbers_of_sales, CAST(SUM(product_quantity) AS BIGINT) AS product_quantity_count
FROM orders_final WHERE store_code = 'WEB-1388012W'
UNION ALL
SELECT 'Offline', COUNT(*), CAST(SUM(product_quantity) AS BIGINT)
FROM orders_final WHERE store_code != 'WEB-1388012W'
