SELECT o.user_uuid, COUNT(*) AS orders,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.price AS DECIMAL(20,2))), 2) AS DOUBLE) AS total_sales
FROM orders_final o
LEFT JOIN (SELECT product_code, SUM(CAST(product_price_pounds AS DECIMAL(20,2))) AS price
           FROM products_final GROUP BY product_code) p ON o.product_code = p.product_code
GROUP BY o.user_uuid
ORDER BY total_sales DESC NULLS LAST, o.user_uuid ASC
LIMIT 10
