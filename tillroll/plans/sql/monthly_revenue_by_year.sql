SELECT d."year" AS "year", d."month" AS "month", COUNT(*) AS orders,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))), 2) AS DOUBLE) AS total_sales
FROM orders_final o
JOIN dates_final d ON o.date_uuid = d.date_uuid
JOIN products_final p ON o.product_code = p.product_code
GROUP BY d."year", d."month"
