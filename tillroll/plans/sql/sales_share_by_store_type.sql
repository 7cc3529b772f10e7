SELECT s.store_type,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))) * 100
                  / (SELECT SUM(o2.product_quantity * CAST(p2.product_price_pounds AS DECIMAL(20,2)))
                     FROM orders_final o2 JOIN products_final p2 ON o2.product_code = p2.product_code), 2) AS DOUBLE)
           AS "percentage_total(%)"
FROM orders_final o
JOIN stores_final s ON o.store_code = s.store_code
JOIN products_final p ON o.product_code = p.product_code
GROUP BY s.store_type
