SELECT o.order_id, o.store_code FROM orders_final o
WHERE o.store_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stores_final s WHERE s.store_code = o.store_code)
