SELECT o.order_id, o.product_code FROM orders_final o
WHERE o.product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products_final p WHERE p.product_code = o.product_code)
