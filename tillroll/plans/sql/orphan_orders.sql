SELECT * FROM (
    SELECT o.order_id,
           (o.date_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dates_final d WHERE lower(d.date_uuid) = lower(o.date_uuid))) AS missing_date,
           (o.user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users_final u WHERE lower(u.user_uuid) = lower(o.user_uuid))) AS missing_user,
           (o.card_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards_final c WHERE c.card_number = o.card_number)) AS missing_card,
           (o.store_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores_final s WHERE s.store_code = o.store_code)) AS missing_store,
           (o.product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_final p WHERE p.product_code = o.product_code)) AS missing_product
    FROM orders_final o
) WHERE missing_date OR missing_user OR missing_card OR missing_store OR missing_product
