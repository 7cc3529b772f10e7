SELECT * FROM stores_final
