SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(key_violations AS BIGINT) AS key_violations,
       CAST(type_violations AS BIGINT) AS type_violations,
       key_violations = 0 AND type_violations = 0 AS written,
       CAST(CASE WHEN table_name = 'orders_table' THEN (
           SELECT COUNT(*) FROM orders_final o
           WHERE (o.date_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dates_final d WHERE lower(d.date_uuid) = lower(o.date_uuid)))
              OR (o.user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users_final u WHERE lower(u.user_uuid) = lower(o.user_uuid)))
              OR (o.card_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards_final c WHERE c.card_number = o.card_number))
              OR (o.store_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores_final s WHERE s.store_code = o.store_code))
              OR (o.product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_final p WHERE p.product_code = o.product_code))
       ) ELSE 0 END AS BIGINT) AS fk_violations
FROM (
SELECT 'dim_users' AS table_name,
       (SELECT COUNT(*) FROM users_final) AS rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM users_final GROUP BY "user_uuid" HAVING COUNT(*) > 1 OR "user_uuid" IS NULL)) AS key_violations,
       (SELECT COUNT(*) FROM users_final WHERE COALESCE("first_name" IS NOT NULL AND length("first_name") > 255, FALSE) OR COALESCE("last_name" IS NOT NULL AND length("last_name") > 255, FALSE) OR COALESCE("country_code" IS NOT NULL AND length("country_code") > 255, FALSE) OR COALESCE("user_uuid" IS NOT NULL AND NOT regexp_full_match("user_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE)) AS type_violations
UNION ALL
SELECT 'dim_card_details' AS table_name,
       (SELECT COUNT(*) FROM cards_final) AS rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM cards_final GROUP BY "card_number" HAVING COUNT(*) > 1 OR "card_number" IS NULL)) AS key_violations,
       (SELECT COUNT(*) FROM cards_final WHERE COALESCE("card_number" IS NOT NULL AND length("card_number") > 25, FALSE) OR COALESCE("expiry_date" IS NOT NULL AND length("expiry_date") > 5, FALSE)) AS type_violations
UNION ALL
SELECT 'dim_store_details' AS table_name,
       (SELECT COUNT(*) FROM stores_clean) AS rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM stores_clean GROUP BY "store_code" HAVING COUNT(*) > 1 OR "store_code" IS NULL)) AS key_violations,
       (SELECT COUNT(*) FROM stores_clean WHERE COALESCE("longitude" IS NOT NULL AND NOT regexp_full_match("longitude", '(?i)\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?inf(?:inity)?|nan)\s*'), FALSE) OR COALESCE("latitude" IS NOT NULL AND NOT regexp_full_match("latitude", '(?i)\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?inf(?:inity)?|nan)\s*'), FALSE) OR COALESCE("locality" IS NOT NULL AND length("locality") > 255, FALSE) OR COALESCE("store_type" IS NOT NULL AND length("store_type") > 255, FALSE) OR COALESCE("continent" IS NOT NULL AND length("continent") > 255, FALSE) OR COALESCE("store_code" IS NOT NULL AND length("store_code") > 12, FALSE) OR COALESCE("staff_numbers" IS NOT NULL AND (round("staff_numbers") < -32768 OR round("staff_numbers") > 32767), FALSE) OR COALESCE("country_code" IS NOT NULL AND length("country_code") > 2, FALSE)) AS type_violations
UNION ALL
SELECT 'dim_products' AS table_name,
       (SELECT COUNT(*) FROM products_final) AS rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM products_final GROUP BY "product_code" HAVING COUNT(*) > 1 OR "product_code" IS NULL)) AS key_violations,
       (SELECT COUNT(*) FROM products_final WHERE COALESCE("ean" IS NOT NULL AND length("ean") > 17, FALSE) OR COALESCE("product_code" IS NOT NULL AND length("product_code") > 11, FALSE) OR COALESCE("uuid" IS NOT NULL AND NOT regexp_full_match("uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE) OR COALESCE("weight_class" IS NOT NULL AND length("weight_class") > 14, FALSE)) AS type_violations
UNION ALL
SELECT 'orders_table' AS table_name,
       (SELECT COUNT(*) FROM orders_clean) AS rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM orders_clean GROUP BY "order_id" HAVING COUNT(*) > 1 OR "order_id" IS NULL)) AS key_violations,
       (SELECT COUNT(*) FROM orders_clean WHERE COALESCE("date_uuid" IS NOT NULL AND NOT regexp_full_match("date_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE) OR COALESCE("user_uuid" IS NOT NULL AND NOT regexp_full_match("user_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE) OR COALESCE("card_number" IS NOT NULL AND length("card_number") > 19, FALSE) OR COALESCE("store_code" IS NOT NULL AND length("store_code") > 12, FALSE) OR COALESCE("product_code" IS NOT NULL AND length("product_code") > 11, FALSE) OR COALESCE("product_quantity" IS NOT NULL AND (round("product_quantity") < -32768 OR round("product_quantity") > 32767), FALSE)) AS type_violations
UNION ALL
SELECT 'dim_date_times' AS table_name,
       (SELECT COUNT(*) FROM dates_final) AS rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dates_final GROUP BY "date_uuid" HAVING COUNT(*) > 1 OR "date_uuid" IS NULL)) AS key_violations,
       (SELECT COUNT(*) FROM dates_final WHERE COALESCE("timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE) OR COALESCE("month" IS NOT NULL AND length("month") > 2, FALSE) OR COALESCE("day" IS NOT NULL AND length("day") > 2, FALSE) OR COALESCE("year" IS NOT NULL AND length("year") > 4, FALSE) OR COALESCE("time_period" IS NOT NULL AND length("time_period") > 10, FALSE) OR COALESCE("date_uuid" IS NOT NULL AND NOT regexp_full_match("date_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE)) AS type_violations
)
