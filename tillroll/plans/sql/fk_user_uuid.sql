SELECT o.order_id, o.user_uuid FROM orders_final o
WHERE o.user_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users_final u WHERE lower(u.user_uuid) = lower(o.user_uuid))
