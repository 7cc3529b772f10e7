SELECT s.country_code, s.store_type, COUNT(*) AS orders,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))), 2) AS DOUBLE) AS total_sales
FROM orders_final o
JOIN stores_final s ON o.store_code = s.store_code
JOIN products_final p ON o.product_code = p.product_code
GROUP BY s.country_code, s.store_type
