SELECT p.weight_class, COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))), 2) AS DOUBLE) AS total_sales
FROM orders_final o JOIN products_final p ON o.product_code = p.product_code
GROUP BY p.weight_class
ORDER BY total_sales DESC NULLS LAST, p.weight_class ASC
