SELECT unnamed_0, product_code,
       CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(date_added, '%Y-%m-%d') AS DATE) END AS date_added
FROM products
