SELECT o.order_id, o.card_number FROM orders_final o
WHERE o.card_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cards_final c WHERE c.card_number = o.card_number)
