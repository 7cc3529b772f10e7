SELECT 'dim_users' AS table_name, CAST(user_uuid AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM users_final GROUP BY user_uuid HAVING COUNT(*) > 1 OR user_uuid IS NULL
UNION ALL
SELECT 'dim_card_details', card_number, COUNT(*) FROM cards_final GROUP BY card_number HAVING COUNT(*) > 1 OR card_number IS NULL
UNION ALL
SELECT 'dim_store_details', store_code, COUNT(*) FROM stores_final GROUP BY store_code HAVING COUNT(*) > 1 OR store_code IS NULL
UNION ALL
SELECT 'dim_products', product_code, COUNT(*) FROM products_final GROUP BY product_code HAVING COUNT(*) > 1 OR product_code IS NULL
UNION ALL
SELECT 'orders_table', CAST(order_id AS VARCHAR), COUNT(*) FROM orders_final GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'dim_date_times', date_uuid, COUNT(*) FROM dates_final GROUP BY date_uuid HAVING COUNT(*) > 1 OR date_uuid IS NULL
