SELECT * FROM products_final
