SELECT * EXCLUDE ("index") FROM orders_table
