SELECT unnamed_0, product_code, removed, removed IS NOT DISTINCT FROM 'Still_avaliable' AS still_available
FROM products
