SELECT * FROM orders_final
