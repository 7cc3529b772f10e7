SELECT unnamed_0, product_code,
       lower(regexp_replace(product_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS product_name
FROM products
