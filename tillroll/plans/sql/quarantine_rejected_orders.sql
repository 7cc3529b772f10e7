SELECT level_0, "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity, reason
FROM (
    SELECT *,
           CASE WHEN rn > 1 THEN 'duplicate'
                WHEN k_date IS NULL OR k_user IS NULL OR k_card IS NULL OR k_store IS NULL
                     OR k_product IS NULL OR level_0 IS NULL OR "index" IS NULL OR product_quantity IS NULL
                     THEN 'incomplete'
                WHEN NOT regexp_full_match(k_user, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
                     THEN 'bad_user_uuid'
           END AS reason
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY level_0, "index", k_date, k_user, k_card, k_store, k_product, product_quantity
                   ORDER BY date_uuid ASC NULLS FIRST, user_uuid ASC NULLS FIRST,
                            card_number ASC NULLS FIRST, store_code ASC NULLS FIRST,
                            product_code ASC NULLS FIRST) AS rn
        FROM (
            SELECT *, NULLIF(date_uuid, 'NULL') AS k_date, NULLIF(user_uuid, 'NULL') AS k_user,
                   NULLIF(card_number, 'NULL') AS k_card, NULLIF(store_code, 'NULL') AS k_store,
                   NULLIF(product_code, 'NULL') AS k_product
            FROM orders_table
        )
    )
)
WHERE reason IS NOT NULL
