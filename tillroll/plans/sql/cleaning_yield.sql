SELECT table_name, rows_in, rows_out, GREATEST(rows_in - rows_out, 0) AS rows_removed FROM (
    SELECT 'legacy_users' AS table_name, (SELECT COUNT(*) FROM legacy_users) AS rows_in, (SELECT COUNT(*) FROM users_final) AS rows_out
    UNION ALL SELECT 'card_details', (SELECT COUNT(*) FROM card_details), (SELECT COUNT(*) FROM cards_final)
    UNION ALL SELECT 'store_details', (SELECT COUNT(*) FROM store_details), (SELECT COUNT(*) FROM stores_final)
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM products_final)
    UNION ALL SELECT 'orders_table', (SELECT COUNT(*) FROM orders_table), (SELECT COUNT(*) FROM orders_final)
    UNION ALL SELECT 'date_times', (SELECT COUNT(*) FROM date_times), (SELECT COUNT(*) FROM dates_final)
)
