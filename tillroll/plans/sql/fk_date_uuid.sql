SELECT o.order_id, o.date_uuid FROM orders_final o
WHERE o.date_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dates_final d WHERE lower(d.date_uuid) = lower(o.date_uuid))
