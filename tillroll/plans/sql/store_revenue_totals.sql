SELECT o.store_code, COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       (SELECT CAST(ROUND(SUM(o2.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))), 2) AS DOUBLE)
        FROM orders_final o2 JOIN products_final p ON o2.product_code = p.product_code
        WHERE o2.store_code = o.store_code) AS revenue
FROM orders_final o
GROUP BY o.store_code
