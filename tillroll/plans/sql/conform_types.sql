SELECT 'dim_users' AS table_name, 'first_name' AS column_name, 'varchar(255)' AS target_type, COUNT(*) FILTER (WHERE "first_name" IS NOT NULL AND length("first_name") > 255) AS violations FROM users_final
UNION ALL
SELECT 'dim_users' AS table_name, 'last_name' AS column_name, 'varchar(255)' AS target_type, COUNT(*) FILTER (WHERE "last_name" IS NOT NULL AND length("last_name") > 255) AS violations FROM users_final
UNION ALL
SELECT 'dim_users' AS table_name, 'country_code' AS column_name, 'varchar(255)' AS target_type, COUNT(*) FILTER (WHERE "country_code" IS NOT NULL AND length("country_code") > 255) AS violations FROM users_final
UNION ALL
SELECT 'dim_users' AS table_name, 'date_of_birth' AS column_name, 'date' AS target_type, COUNT(*) FILTER (WHERE "date_of_birth" IS NOT NULL AND FALSE) AS violations FROM users_final
UNION ALL
SELECT 'dim_users' AS table_name, 'join_date' AS column_name, 'date' AS target_type, COUNT(*) FILTER (WHERE "join_date" IS NOT NULL AND FALSE) AS violations FROM users_final
UNION ALL
SELECT 'dim_users' AS table_name, 'user_uuid' AS column_name, 'uuid' AS target_type, COUNT(*) FILTER (WHERE "user_uuid" IS NOT NULL AND NOT regexp_full_match("user_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS violations FROM users_final
UNION ALL
SELECT 'dim_card_details' AS table_name, 'card_number' AS column_name, 'varchar(25)' AS target_type, COUNT(*) FILTER (WHERE "card_number" IS NOT NULL AND length("card_number") > 25) AS violations FROM cards_final
UNION ALL
SELECT 'dim_card_details' AS table_name, 'expiry_date' AS column_name, 'varchar(5)' AS target_type, COUNT(*) FILTER (WHERE "expiry_date" IS NOT NULL AND length("expiry_date") > 5) AS violations FROM cards_final
UNION ALL
SELECT 'dim_card_details' AS table_name, 'date_payment_confirmed' AS column_name, 'date' AS target_type, COUNT(*) FILTER (WHERE "date_payment_confirmed" IS NOT NULL AND FALSE) AS violations FROM cards_final
UNION ALL
SELECT 'dim_store_details' AS table_name, 'longitude' AS column_name, 'float' AS target_type, COUNT(*) FILTER (WHERE "longitude" IS NOT NULL AND NOT regexp_full_match("longitude", '(?i)\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?inf(?:inity)?|nan)\s*')) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'latitude' AS column_name, 'float' AS target_type, COUNT(*) FILTER (WHERE "latitude" IS NOT NULL AND NOT regexp_full_match("latitude", '(?i)\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?inf(?:inity)?|nan)\s*')) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'locality' AS column_name, 'varchar(255)' AS target_type, COUNT(*) FILTER (WHERE "locality" IS NOT NULL AND length("locality") > 255) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'store_type' AS column_name, 'varchar(255)' AS target_type, COUNT(*) FILTER (WHERE "store_type" IS NOT NULL AND length("store_type") > 255) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'continent' AS column_name, 'varchar(255)' AS target_type, COUNT(*) FILTER (WHERE "continent" IS NOT NULL AND length("continent") > 255) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'store_code' AS column_name, 'varchar(12)' AS target_type, COUNT(*) FILTER (WHERE "store_code" IS NOT NULL AND length("store_code") > 12) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'staff_numbers' AS column_name, 'smallint' AS target_type, COUNT(*) FILTER (WHERE "staff_numbers" IS NOT NULL AND (round("staff_numbers") < -32768 OR round("staff_numbers") > 32767)) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'opening_date' AS column_name, 'date' AS target_type, COUNT(*) FILTER (WHERE "opening_date" IS NOT NULL AND FALSE) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_store_details' AS table_name, 'country_code' AS column_name, 'varchar(2)' AS target_type, COUNT(*) FILTER (WHERE "country_code" IS NOT NULL AND length("country_code") > 2) AS violations FROM stores_clean
UNION ALL
SELECT 'dim_products' AS table_name, 'product_price_pounds' AS column_name, 'float' AS target_type, COUNT(*) FILTER (WHERE "product_price_pounds" IS NOT NULL AND FALSE) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'weight_kg' AS column_name, 'float' AS target_type, COUNT(*) FILTER (WHERE "weight_kg" IS NOT NULL AND FALSE) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'ean' AS column_name, 'varchar(17)' AS target_type, COUNT(*) FILTER (WHERE "ean" IS NOT NULL AND length("ean") > 17) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'product_code' AS column_name, 'varchar(11)' AS target_type, COUNT(*) FILTER (WHERE "product_code" IS NOT NULL AND length("product_code") > 11) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'date_added' AS column_name, 'date' AS target_type, COUNT(*) FILTER (WHERE "date_added" IS NOT NULL AND FALSE) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'uuid' AS column_name, 'uuid' AS target_type, COUNT(*) FILTER (WHERE "uuid" IS NOT NULL AND NOT regexp_full_match("uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'still_available' AS column_name, 'bool' AS target_type, COUNT(*) FILTER (WHERE "still_available" IS NOT NULL AND FALSE) AS violations FROM products_final
UNION ALL
SELECT 'dim_products' AS table_name, 'weight_class' AS column_name, 'varchar(14)' AS target_type, COUNT(*) FILTER (WHERE "weight_class" IS NOT NULL AND length("weight_class") > 14) AS violations FROM products_final
UNION ALL
SELECT 'orders_table' AS table_name, 'order_id' AS column_name, 'bigint' AS target_type, COUNT(*) FILTER (WHERE "order_id" IS NOT NULL AND FALSE) AS violations FROM orders_clean
UNION ALL
SELECT 'orders_table' AS table_name, 'date_uuid' AS column_name, 'uuid' AS target_type, COUNT(*) FILTER (WHERE "date_uuid" IS NOT NULL AND NOT regexp_full_match("date_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS violations FROM orders_clean
UNION ALL
SELECT 'orders_table' AS table_name, 'user_uuid' AS column_name, 'uuid' AS target_type, COUNT(*) FILTER (WHERE "user_uuid" IS NOT NULL AND NOT regexp_full_match("user_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS violations FROM orders_clean
UNION ALL
SELECT 'orders_table' AS table_name, 'card_number' AS column_name, 'varchar(19)' AS target_type, COUNT(*) FILTER (WHERE "card_number" IS NOT NULL AND length("card_number") > 19) AS violations FROM orders_clean
UNION ALL
SELECT 'orders_table' AS table_name, 'store_code' AS column_name, 'varchar(12)' AS target_type, COUNT(*) FILTER (WHERE "store_code" IS NOT NULL AND length("store_code") > 12) AS violations FROM orders_clean
UNION ALL
SELECT 'orders_table' AS table_name, 'product_code' AS column_name, 'varchar(11)' AS target_type, COUNT(*) FILTER (WHERE "product_code" IS NOT NULL AND length("product_code") > 11) AS violations FROM orders_clean
UNION ALL
SELECT 'orders_table' AS table_name, 'product_quantity' AS column_name, 'smallint' AS target_type, COUNT(*) FILTER (WHERE "product_quantity" IS NOT NULL AND (round("product_quantity") < -32768 OR round("product_quantity") > 32767)) AS violations FROM orders_clean
UNION ALL
SELECT 'dim_date_times' AS table_name, 'timestamp' AS column_name, 'time' AS target_type, COUNT(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) AS violations FROM dates_final
UNION ALL
SELECT 'dim_date_times' AS table_name, 'month' AS column_name, 'varchar(2)' AS target_type, COUNT(*) FILTER (WHERE "month" IS NOT NULL AND length("month") > 2) AS violations FROM dates_final
UNION ALL
SELECT 'dim_date_times' AS table_name, 'day' AS column_name, 'varchar(2)' AS target_type, COUNT(*) FILTER (WHERE "day" IS NOT NULL AND length("day") > 2) AS violations FROM dates_final
UNION ALL
SELECT 'dim_date_times' AS table_name, 'year' AS column_name, 'varchar(4)' AS target_type, COUNT(*) FILTER (WHERE "year" IS NOT NULL AND length("year") > 4) AS violations FROM dates_final
UNION ALL
SELECT 'dim_date_times' AS table_name, 'time_period' AS column_name, 'varchar(10)' AS target_type, COUNT(*) FILTER (WHERE "time_period" IS NOT NULL AND length("time_period") > 10) AS violations FROM dates_final
UNION ALL
SELECT 'dim_date_times' AS table_name, 'date_uuid' AS column_name, 'uuid' AS target_type, COUNT(*) FILTER (WHERE "date_uuid" IS NOT NULL AND NOT regexp_full_match("date_uuid", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS violations FROM dates_final
