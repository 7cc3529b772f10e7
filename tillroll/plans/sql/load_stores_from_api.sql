SELECT * FROM api_stores_final
